"""Jobs that tune what is made of stored probabilities: blend weights, class factors and temperatures."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.probs import N_CLASSES, pred_label
from postsift.operators import blend as blend_ops
from postsift.operators import metrics as m
from postsift.plans import scores
from postsift.plans.postings import FOLD_SEED, K_FOLDS
from postsift.session import materialize, run_folder
from postsift.sources import sinks, tables


def blend_search_trace(spark: SparkSession, table_dir: str, models: list[str] | None = None) -> DataFrame:
    """Every weight vector that the search of blend_ensemble scores: candidate, weights, macro_f1, best (so far)."""
    models = models or scores.BLEND_MODELS
    trace = blend_ops.search_trace_f1(blend_ops.search_rows(scores.oof(spark, table_dir), models), len(models))
    best = accumulate((score for _, score in trace), max)
    return spark.createDataFrame([(k, dict(zip(models, w)), score, top) for k, ((w, score), top) in enumerate(zip(trace, best), 1)],
                                 "candidate int, weights map<string,double>, macro_f1 double, best double")


def blend_holdout_scores(spark: SparkSession, table_dir: str, models: list[str] | None = None, k: int = K_FOLDS,
                         seed: int = FOLD_SEED) -> DataFrame:
    """Do searched blend weights hold up on postings that the search never saw? One row per fold.

    fold, n_search, n_held, weights (searched outside the fold), f1_search and f1_held
    (their macro F1 on either side) and f1_equal (that of equal weights on the fold).
    Postings without a fold are always searched on.
    """
    models = models or list(scores.SUBMISSION_BLEND)
    folds = tables.fold_tables(spark, table_dir).where((F.col("k") == k) & (F.col("seed") == seed)).dropDuplicates(["id"]).select("id", "fold")
    known = folds.select("id", F.col("fold").alias("_fold"))
    rows = blend_ops.search_rows(scores.oof(spark, table_dir), models).join(known, "id", "left")
    rows = materialize(rows, f"{run_folder(spark, 'blend_holdout_scores')}/rows")
    sizes = {r["_fold"]: r["n"] for r in rows.groupBy("_fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    equal, out = (1 / len(models),) * len(models), []
    for fold in sorted(f for f in sizes if f is not None):
        n_search = sum(sizes.values()) - sizes[fold]
        weights, f1_search = equal, None
        if n_search:
            outside = rows.where(F.col("_fold").isNull() | (F.col("_fold") != fold))
            weights, f1_search = blend_ops.best_of(blend_ops.search_trace_f1(outside, len(models)))
        held = {r["cand"]: r["macro_f1"] for r in blend_ops.score_candidates_f1(rows.where(F.col("_fold") == fold), [weights, equal]).collect()}
        out.append((fold, n_search, sizes[fold], dict(zip(models, weights)), f1_search, held[0], held[1]))
    return spark.createDataFrame(out, "fold int, n_search bigint, n_held bigint, weights map<string,double>, f1_search double, "
                                      "f1_held double, f1_equal double")


def class_factor_submission(spark: SparkSession, table_dir: str, model: str = scores.PSEUDO_LABEL_MODEL,
                            out_dir: str | None = None) -> DataFrame:
    """A submission in which small classes aren't overlooked: id, factors, label.

    One factor per class is searched for the highest macro F1 on the model's
    out-of-fold rows and applied to its averaged test probabilities. The run folder
    gets submission/ and result/ (model, factors, macro F1 with them and with equal ones).
    """
    out = run_folder(spark, "class_factor_submission", out_dir)
    trace = blend_ops.search_class_factors(scores.oof(spark, table_dir).where(F.col("model") == model))
    factors, f1 = blend_ops.best_of(trace)
    averaged = scores.average_folds(spark, table_dir).where(F.col("model") == model)
    weighed = F.array(*[F.element_at("probs", j + 1) * factors[j] for j in range(N_CLASSES)])
    result = materialize(averaged.select("id", F.lit(list(factors)).alias("factors"), pred_label(weighed).alias("label")), f"{out}/labels")
    sinks.write_submission(result, f"{out}/submission")
    sinks.write_result_record(spark, {"model": model, "factors": list(factors), "macro_f1": f1, "macro_f1_equal": trace[0][1]}, f"{out}/result")
    return result


def calibrate_predictions(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Make the probabilities of all models mean the same: model, n, temperature, loss_before, loss_after.

    The temperature is found on out-of-fold rows. The calibrated rows of the whole
    store, test rows too, go to predictions/ in the run folder; models without
    out-of-fold rows stay as they are.
    """
    found = m.best_temperatures(scores.oof(spark, table_dir))
    result = spark.createDataFrame([(name, *own) for name, own in sorted(found.items())],
                                   "model string, n bigint, temperature double, loss_before double, loss_after double")
    power = F.lit(1.0) / F.coalesce("temperature", F.lit(1.0))
    raised = F.transform("probs", lambda p: F.pow(F.greatest(p, F.lit(m.LOG_CLIP)), power))
    store = scores.store(spark, table_dir).join(F.broadcast(result.select("model", "temperature")), "model", "left").withColumn("raised", raised)
    total = F.aggregate("raised", F.lit(0.0), lambda a, x: a + x)
    sinks.append_predictions(store.withColumn("probs", F.transform("raised", lambda p: p / total)),
                             f"{run_folder(spark, 'calibrate_predictions', out_dir)}/predictions")
    return result
