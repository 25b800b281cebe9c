"""Text classifiers per training run, on Spark ML.

Features are hashed word counts of the plain posting text; the classifier is
multinomial naive Bayes with optional balanced class weights. A fit is one
distributed aggregation of feature vectors per class, and the fitted model
(classes x features) is what Spark ships to the tasks that score rows.
Runs 0..k-1 train on the other folds, run 'A' on every row.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsift.functions.probs import N_CLASSES, pred_label
from postsift.functions.text import words
from postsift.operators.folds import ALL_RUN, run_names
from postsift.session import keep

NUM_FEATURES = 1 << 18
SMOOTHING = 1.0


def with_tokens(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add `tokens`: lower-cased words of the text (empty for null)."""
    return df.withColumn("tokens", words(F.col(text_col)))


def classifier(num_features: int = NUM_FEATURES, smoothing: float = SMOOTHING) -> Pipeline:
    stages = [HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
              NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial",
                         weightCol="weight")]
    return Pipeline(stages=stages)


def training_rows(folds: DataFrame, run: str) -> DataFrame:
    """Rows a run trains on, with label (jobflag - 1) and the run's balanced class weight."""
    rows = folds if run == ALL_RUN else folds.where(F.col("fold") != int(run))
    counts = rows.groupBy("jobflag").agg(F.count(F.lit(1)).alias("_nc"))
    total = F.sum("_nc").over(Window.partitionBy())
    weights = counts.select("jobflag", (total / (F.lit(N_CLASSES) * F.col("_nc"))).alias("weight"))
    return rows.join(F.broadcast(weights), "jobflag").withColumn("label", (F.col("jobflag") - 1).cast("double"))


def fit_runs(folds: DataFrame, k: int = 4, num_features: int = NUM_FEATURES, smoothing: float = SMOOTHING,
             runs: Iterable[str] | None = None) -> dict[str, PipelineModel]:
    """One fitted pipeline per run (runs 0..k-1 and 'A'); folds has tokens, jobflag, fold.

    Words are hashed once for all runs, which are then fitted at the same time. Every
    class gets one empty row of no real weight, so that each model has all four
    classes in order, also where a run's training side lacks one.
    """
    wanted = list(runs or run_names(k))
    hashing, bayes = classifier(num_features, smoothing).getStages()
    rows = hashing.transform(folds).select("fold", "jobflag", "features")
    if len(wanted) > 1:
        rows = keep(rows, "hashed_words")
    empty = hashing.transform(folds.sparkSession.range(N_CLASSES).select(
        F.array().cast("array<string>").alias("tokens"), F.col("id").cast("double").alias("label"),
        F.lit(1e-9).alias("weight"))).drop("tokens")

    def fit(run: str) -> PipelineModel:
        side = training_rows(rows, run).select("label", "weight", "features")
        return PipelineModel([hashing, bayes.fit(side.unionByName(empty))])

    with ThreadPoolExecutor(max_workers=len(wanted)) as pool:
        return dict(zip(wanted, pool.map(fit, wanted)))


def seen_classes(model: PipelineModel) -> np.ndarray:
    """Which classes the model has seen words of; all if it has seen none at all."""
    seen = np.ptp(model.stages[-1].theta.toArray(), axis=1) > 0
    return seen if seen.any() else ~seen


def four_probs(model: PipelineModel, probability: str) -> Column:
    """Probabilities of classes 1..4; 0 for a class that the model has seen no words of."""
    probs = vector_to_array(probability)
    seen = seen_classes(model)
    if seen.all():
        return probs
    total = sum((F.element_at(probs, j + 1) for j in range(N_CLASSES) if seen[j]), F.lit(0.0))
    return F.array(*[F.element_at(probs, j + 1) / total if seen[j] else F.lit(0.0) for j in range(N_CLASSES)])


def class_probs(model: PipelineModel, rows: DataFrame, name: str = "probs") -> DataFrame:
    """rows plus `name` = the model's class probabilities as array<double>."""
    scored = model.transform(rows)
    return scored.select(*rows.columns, four_probs(model, "probability").alias(name))


def deciding_words(model: PipelineModel, rows: DataFrame, k: int = 5) -> DataFrame:
    """id, rank, word, label, p_label, drop: the k words of each text (id, tokens) that its class depends on most.

    drop is what the probability of the predicted class loses if all occurrences of
    the word are left out; words that add nothing are left out. The model's scores
    are sums over words, so each different word of all texts is scored once by itself
    and taken off the sums of its texts, instead of scoring a text again without it.
    """
    classes = [j for j in range(N_CLASSES) if seen_classes(model)[j]]
    prior = model.stages[-1].pi.toArray()

    def label_prob(sums: list[Column]) -> Column:
        top = F.greatest(*sums) if len(sums) > 1 else sums[0]
        own = sum((F.when(F.col("label") == j + 1, F.exp(s - top)).otherwise(0.0) for j, s in zip(classes, sums)), F.lit(0.0))
        return own / sum((F.exp(s - top) for s in sums), F.lit(0.0))

    # Read for the different words and for the texts; a text's rows stay together from here on.
    rows = keep(rows.select("id", "tokens"), "explained_rows")
    alone = model.transform(rows.select(F.explode("tokens").alias("word")).distinct().withColumn("tokens", F.array("word"))).select(
        "word", vector_to_array("rawPrediction").alias("alone"))
    scored = model.transform(rows.repartition("id")).select(
        "id", "tokens", pred_label(four_probs(model, "probability")).alias("label"), vector_to_array("rawPrediction").alias("sums"))
    sums = [f"sum{j}" for j in classes]
    scored = scored.select("id", "label", *[F.col("sums")[j].alias(s) for j, s in zip(classes, sums)], F.explode("tokens").alias("word"))
    words_ = scored.groupBy("id", "word").agg(F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in ("label", *sums)])
    whole = [F.col(s) for s in sums]
    without = [F.col(s) - F.col("n") * (F.col("alone")[j] - float(prior[j])) for j, s in zip(classes, sums)]
    effects = words_.join(alone, "word").select("id", "word", "label", label_prob(whole).alias("p_label"), label_prob(without).alias("p_without")) \
        .withColumn("drop", F.col("p_label") - F.col("p_without")).where("drop > 0")
    order = Window.partitionBy("id").orderBy(F.col("drop").desc(), F.col("word"))
    return effects.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "id", "rank", "word", "label", "p_label", "drop")


def out_of_fold(models: dict[str, PipelineModel], folds: DataFrame, k: int = 4) -> DataFrame:
    """id, fold, jobflag, probs, pred: each row scored by the model of its own fold."""
    parts = []
    for i in range(k):
        rows = folds.where(F.col("fold") == i).select("id", "fold", "jobflag", "tokens")
        parts.append(class_probs(models[str(i)], rows))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("id", "fold", "jobflag", "probs", pred_label(F.col("probs")).alias("pred"))


def with_run_probs(models: dict[str, PipelineModel], rows: DataFrame) -> DataFrame:
    """rows (with tokens) plus a column _p_<run> of class probabilities for each run; words are hashed once."""
    first = next(iter(models.values()))
    out = first.stages[0].transform(rows)
    for run, model in models.items():
        name = f"_p_{run}"
        bayes = model.stages[-1].copy()
        bayes.setProbabilityCol(name).setRawPredictionCol(f"_raw_{run}").setPredictionCol(f"_pred_{run}")
        out = bayes.transform(out).withColumn(name, four_probs(model, name)).drop(f"_raw_{run}", f"_pred_{run}")
    return out.drop("features")


def score_runs(models: dict[str, PipelineModel], rows: DataFrame) -> DataFrame:
    """run, id, probs for every present run model over rows (id, tokens)."""
    each = F.array(*[F.struct(F.lit(run).alias("run"), "id", F.col(f"_p_{run}").alias("probs")) for run in models])
    return with_run_probs(models, rows.select("id", "tokens")).select(F.inline(each))


def both_sides(models: dict[str, PipelineModel], folds: DataFrame) -> DataFrame:
    """run, held_out, jobflag, probs: every row of the fold table scored by every run, in one pass."""
    each = F.array(*[F.struct(F.lit(run).alias("run"), (F.col("fold").cast("string") == run).alias("held_out"), "jobflag",
                              F.col(f"_p_{run}").alias("probs")) for run in models])
    return with_run_probs(models, folds.select("fold", "jobflag", "tokens")).select(F.inline(each))


def average_runs(scored: DataFrame, all_weight: float = 2.0) -> DataFrame:
    """id, probs: weighted mean over runs (fold runs 1, run 'A' all_weight), by the weights present."""
    w = F.when(F.col("run") == ALL_RUN, F.lit(float(all_weight))).otherwise(F.lit(1.0))
    sums = [F.sum(w * F.element_at("probs", j + 1)).alias(f"_s{j}") for j in range(N_CLASSES)]
    agg = scored.groupBy("id").agg(F.sum(w).alias("_w"), *sums)
    return agg.select("id", F.array(*[F.col(f"_s{j}") / F.col("_w") for j in range(N_CLASSES)]).alias("probs"))


def score_columns(models: dict[str, PipelineModel], rows: DataFrame, all_weight: float = 2.0) -> DataFrame:
    """rows plus `probs`: the weighted run average computed column-wise (no aggregation).

    Each run model adds a probability column to the same rows, so this also
    works on a streaming DataFrame.
    """
    weights = [(float(all_weight) if run == ALL_RUN else 1.0, f"_p_{run}") for run in models]
    total = sum(w for w, _ in weights)
    avg = F.array(*[sum((F.lit(w) * F.element_at(n, j + 1) for w, n in weights), F.lit(0.0)) / F.lit(total)
                    for j in range(N_CLASSES)])
    return with_run_probs(models, rows).withColumn("probs", avg).drop(*[n for _, n in weights])
