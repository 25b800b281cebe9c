"""Scores of out-of-fold predictions: confusion counts, F1, accuracy, losses, histograms.

Input is an out-of-fold table (model, id, fold, jobflag, probs, pred, p_true,
correct). Every score is an aggregate with map-side combine: per task a few
counts per (model, class) leave before the shuffle, however many rows a model has.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsift.functions import losses
from postsift.functions.probs import N_CLASSES, pred_label
from postsift.operators.rank import id_bucket, two_level_rank
from postsift.session import keep

CLASSES = list(range(1, N_CLASSES + 1))
SPREAD_DRAWS = 20_000
HIST_BINS = 10
# Bin edges are the doubles i * 0.1 (so 3 * 0.1 = 0.30000000000000004 > 0.3).
HIST_EDGES = [i * 0.1 for i in range(HIST_BINS + 1)]


PAIRS = {f"_n{t}{p}": (t, p) for t in CLASSES for p in CLASSES}


def pair_counts() -> list[Column]:
    """An aggregate for each pair of true and predicted class: how many rows have it."""
    return [F.count_if((F.col("jobflag") == t) & (F.col("pred") == p)).alias(name) for name, (t, p) in PAIRS.items()]


def pair_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in PAIRS]


def counted_pairs(n: str) -> list[Column]:
    """The pair counts of rows that stand for `n` rows each."""
    return [F.sum(F.when((F.col("jobflag") == t) & (F.col("pred") == p), F.col(n)).otherwise(0)).alias(name) for name, (t, p) in PAIRS.items()]


def macro_f1_of_pairs() -> Column:
    """Macro F1 of a row that has all pair counts as columns."""
    f1s = []
    for c in CLASSES:
        found = sum(F.col(name) * ((t == c) + (p == c)) for name, (t, p) in PAIRS.items() if c in (t, p))
        f1s.append(F.when(found > 0, 2 * F.col(f"_n{c}{c}") / found))
    return F.try_divide(sum(F.coalesce(f1, F.lit(0.0)) for f1 in f1s), sum(f1.isNotNull().cast("int") for f1 in f1s))


def accuracy_of_pairs() -> Column:
    return sum(F.col(f"_n{c}{c}") for c in CLASSES) / sum(F.col(name) for name in PAIRS)


def confusion_counts(oof: DataFrame, keys: list[str]) -> DataFrame:
    """n per (keys, jobflag, pred) for all 16 pairs of each key present, zeros included.

    One aggregation with a count for each pair, so the input is read once. Rows
    without a key are left out.
    """
    counts = oof.dropna(subset=keys).groupBy(*keys).agg(*pair_counts())
    cells = F.array(*[F.struct(F.lit(t).alias("jobflag"), F.lit(p).alias("pred"), F.col(name).alias("n"))
                      for name, (t, p) in PAIRS.items()])
    return counts.select(*keys, F.inline(cells))


def confusion_matrix(oof: DataFrame) -> DataFrame:
    return confusion_counts(oof, ["model"])


def confusion_rate(confusion: DataFrame) -> DataFrame:
    """rate = n / sum of n over the true class's row; null when that sum is 0."""
    total = F.sum("n").over(Window.partitionBy("model", "jobflag"))
    return confusion.select("model", "jobflag", "pred",
                            F.try_divide(F.col("n").cast("double"), total.cast("double")).alias("rate"))


def label_transition(confusion: DataFrame) -> DataFrame:
    """share of each true class given the predicted class."""
    total = F.sum("n").over(Window.partitionBy("model", "pred"))
    return confusion.select("model", "pred", "jobflag", "n",
                            F.try_divide(F.col("n").cast("double"), total.cast("double")).alias("share"))


def per_class_counts(confusion: DataFrame, keys: list[str]) -> DataFrame:
    """tp, fp, fn per (keys, class) from a full confusion table."""
    exploded = confusion.select(*keys, "jobflag", "pred", "n", F.explode(F.array(*[F.lit(c) for c in CLASSES]))
                                .alias("cls"))
    return exploded.groupBy(*keys, F.col("cls").alias("jobflag")).agg(
        F.sum(F.when((F.col("jobflag") == F.col("cls")) & (F.col("pred") == F.col("cls")), F.col("n"))
              .otherwise(0)).cast("long").alias("tp"),
        F.sum(F.when((F.col("jobflag") != F.col("cls")) & (F.col("pred") == F.col("cls")), F.col("n"))
              .otherwise(0)).cast("long").alias("fp"),
        F.sum(F.when((F.col("jobflag") == F.col("cls")) & (F.col("pred") != F.col("cls")), F.col("n"))
              .otherwise(0)).cast("long").alias("fn"))


def f1_column() -> Column:
    den = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    return F.when(den == 0, F.lit(0.0)).otherwise((2 * F.col("tp")).cast("double") / den.cast("double"))


def per_class_f1(confusion: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = keys or ["model"]
    c = per_class_counts(confusion, keys)
    return c.select(*keys, "jobflag", "tp", "fp", "fn",
                    F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double"))
                    .alias("precision"),
                    F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double"))
                    .alias("recall"),
                    f1_column().alias("f1"))


def macro_f1(confusion: DataFrame, keys: list[str]) -> DataFrame:
    """Mean F1 over classes occurring in truth or prediction (tp + fp + fn > 0)."""
    f1 = per_class_f1(confusion, keys)
    seen = (F.col("tp") + F.col("fp") + F.col("fn")) > 0
    return f1.groupBy(*keys).agg(
        F.sum(seen.cast("int")).cast("int").alias("n_classes"),
        F.avg(F.when(seen, F.col("f1"))).alias("macro_f1"))


def macro_f1_by_model(oof: DataFrame) -> DataFrame:
    return macro_f1(confusion_matrix(oof), ["model"])


def macro_f1_spread(confusion: DataFrame, draws: int = SPREAD_DRAWS, seed: int = 0) -> DataFrame:
    """How far each model's macro F1 moves by chance: model, n, macro_f1, se, lo, hi.

    Drawing a model's n rows anew, with replacement, gives confusion counts of a
    multinomial distribution. These are drawn directly, so the cost doesn't depend
    on the rows. lo and hi are the 2.5 % and 97.5 % quantiles.
    """
    def scores(counts: np.ndarray) -> np.ndarray:
        counts = counts.reshape(-1, N_CLASSES, N_CLASSES)
        hits, found = counts.diagonal(axis1=1, axis2=2), counts.sum(axis=1) + counts.sum(axis=2)
        return (2 * hits / np.maximum(found, 1)).sum(axis=1) / (found > 0).sum(axis=1)

    def spread(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for model, cells in zip(frame["model"], frame["cells"]):
                own = np.array([cell["n"] for cell in cells])
                drawn = scores(np.random.default_rng([seed, crc32(model.encode())]).multinomial(own.sum(), own / own.sum(), draws))
                lo, hi = np.quantile(drawn, [0.025, 0.975], method="inverted_cdf")
                yield pd.DataFrame({"model": [model], "n": own.sum(), "macro_f1": scores(own), "se": drawn.std(), "lo": lo, "hi": hi})

    cells = confusion.groupBy("model").agg(F.array_sort(F.collect_list(F.struct("jobflag", "pred", "n"))).alias("cells"))
    return cells.mapInPandas(spread, "model string, n long, macro_f1 double, se double, lo double, hi double")


def accuracy_by_model(oof: DataFrame) -> DataFrame:
    return oof.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("correct").cast("long")).alias("n_correct")) \
        .withColumn("accuracy", F.col("n_correct") / F.col("n"))


def cv_macro_f1(oof: DataFrame) -> DataFrame:
    """Mean over folds of each fold's macro F1, with the pooled value, min and max.

    Rows are counted once, per fold; the pooled value comes from the sums of these
    counts. Rows without a fold count in the pooled value only.
    """
    per_fold = oof.groupBy("model", "fold").agg(*pair_counts()).withColumn("f1", F.when(F.col("fold").isNotNull(), macro_f1_of_pairs()))
    models = per_fold.groupBy("model").agg(F.count("f1").cast("int").alias("n_folds"), F.avg("f1").alias("cv_f1"),
                                           F.min("f1").alias("f1_min"), F.max("f1").alias("f1_max"), *pair_sums())
    return models.where("n_folds > 0").select("model", "n_folds", "cv_f1", macro_f1_of_pairs().alias("pooled_f1"), "f1_min", "f1_max")


def with_batches(oof: DataFrame, batch: int = 16) -> DataFrame:
    """Add `batch` = (position by id inside (model, fold)) div batch."""
    bucketed = id_bucket(oof, ["model", "fold"])
    ranked = two_level_rank(bucketed, ["model", "fold"], [F.col("id")], F.col("_id_bucket"), "_pos")
    return ranked.drop("_id_bucket").withColumn("batch", ((F.col("_pos") - 1) / batch).cast("int")).drop("_pos")


def batch_mean_metric(oof: DataFrame, batch: int = 16) -> DataFrame:
    """Per (model, fold): accuracy and macro F1 per batch averaged, and pooled over the fold.

    Rows are counted once, per batch; the pooled values come from the sums of these counts.
    """
    per_batch = with_batches(oof, batch).groupBy("model", "fold", "batch").agg(*pair_counts())
    folds = per_batch.withColumns({"acc": accuracy_of_pairs(), "f1": macro_f1_of_pairs()}).groupBy("model", "fold").agg(
        F.count(F.lit(1)).cast("int").alias("n_batches"), F.avg("acc").alias("acc_batch_mean"), F.avg("f1").alias("f1_batch_mean"),
        *pair_sums())
    return folds.select("model", "fold", "n_batches", "acc_batch_mean", "f1_batch_mean", accuracy_of_pairs().alias("acc_pooled"),
                        macro_f1_of_pairs().alias("f1_pooled"))


def leaderboard(oof: DataFrame, class_sizes: dict[int, int]) -> DataFrame:
    """model, n_folds, coverage, cv_f1, pooled_f1, accuracy, log_loss from one aggregate per (model, fold).

    class_sizes: labelled postings per class, for the coverage and for the balanced
    weights of the log loss.
    """
    n, weights = sum(class_sizes.values()), {c: 1 / size for c, size in class_sizes.items() if size}
    nll = -F.log(clipped_true_share(F.col("probs"), F.col("jobflag") - 1))
    weight = sum((F.when(F.col("jobflag") == c, w).otherwise(0.0) for c, w in weights.items()), F.lit(0.0))
    per_fold = oof.groupBy("model", "fold").agg(*pair_counts(), F.sum(weight * nll).alias("loss"), F.sum(weight).alias("weight"))
    models = per_fold.withColumn("f1", F.when(F.col("fold").isNotNull(), macro_f1_of_pairs())).groupBy("model").agg(
        F.count("f1").cast("int").alias("n_folds"), F.avg("f1").alias("cv_f1"), F.sum("loss").alias("loss"), F.sum("weight").alias("weight"),
        *pair_sums())
    return models.where("n_folds > 0").select(
        "model", "n_folds", (sum(F.col(name) for name in PAIRS) / F.lit(float(max(n, 1)))).alias("coverage"), "cv_f1",
        macro_f1_of_pairs().alias("pooled_f1"), accuracy_of_pairs().alias("accuracy"), F.try_divide("loss", "weight").alias("log_loss"))


def focal_loss_coupled(oof: DataFrame, gamma: float = 2.0, batch: int = 16) -> DataFrame:
    """Per batch: mean (1-p_t)^gamma times mean CE, next to the per-row focal mean."""
    batched = with_batches(oof, batch)
    mod = F.pow(F.lit(1.0) - F.col("p_true"), F.lit(float(gamma)))
    ce = losses.cross_entropy(F.col("p_true"))
    return batched.groupBy("model", "fold", "batch").agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        (F.avg(mod) * F.avg(ce)).alias("loss"),
        F.avg(losses.focal(F.col("p_true"), gamma)).alias("loss_per_row"))


def probability_histogram(oof: DataFrame) -> DataFrame:
    """Per (model, jobflag, correct, bin): counts of all four probabilities, and density.

    bin b holds edge_b <= v < edge_{b+1}; the last bin also holds 1.0. Values
    outside [0, 1] fall in no bin.
    """
    edges = F.array(*[F.lit(e) for e in HIST_EDGES[1:HIST_BINS]])
    values = oof.select("model", "jobflag", "correct", F.explode("probs").alias("v"))
    in_range = (F.col("v") >= 0.0) & (F.col("v") <= 1.0)
    # Values outside [0, 1] keep a null bin: they match no cell but keep their
    # model in the count table, which then also gives the models of the grid.
    binned = values.withColumn("bin", F.when(in_range, F.size(F.filter(edges, lambda e: e <= F.col("v")))
                                             .cast("int")))
    counts = binned.groupBy("model", "jobflag", "correct", "bin").agg(F.count(F.lit(1)).alias("n"))
    cells = F.array(*[F.struct(F.lit(j).alias("jobflag"), F.lit(c).alias("correct"), F.lit(b).alias("bin"))
                      for j in CLASSES for c in (True, False) for b in range(HIST_BINS)])
    grid = counts.select("model").distinct().select("model", F.explode(cells).alias("_c")) \
        .select("model", "_c.jobflag", "_c.correct", "_c.bin")
    full = grid.join(counts, ["model", "jobflag", "correct", "bin"], "left") \
        .withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    total = F.sum("n").over(Window.partitionBy("model", "jobflag", "correct"))
    return full.select("model", "jobflag", "correct", "bin", "n",
                       F.try_divide(F.col("n").cast("double"), (F.lit(0.1) * total).cast("double")).alias("density"))


def with_row_losses(oof: DataFrame, class_weight: DataFrame) -> DataFrame:
    """Add ce, ce_weighted, focal, focal_smoothed, dice and w_y to each out-of-fold row."""
    p_t = F.col("p_true")
    joined = oof.join(F.broadcast(class_weight.select("jobflag", F.col("weight").alias("w_y"))), "jobflag", "left")
    return joined.select(
        "*",
        losses.cross_entropy(p_t).alias("ce"),
        losses.cross_entropy(p_t, F.col("w_y")).alias("ce_weighted"),
        losses.focal(p_t, 2.0).alias("focal"),
        losses.focal_smoothed(F.col("probs"), F.col("jobflag") - 1, 2.0, 0.1).alias("focal_smoothed"),
        losses.dice(p_t, 2.0, 1.0).alias("dice"))


def loss_by_row(oof: DataFrame, class_weight: DataFrame) -> DataFrame:
    return with_row_losses(oof, class_weight).select(
        "model", "id", "ce", "ce_weighted", "focal", "focal_smoothed", "dice")


def cross_entropy_by_model(oof: DataFrame, class_weight: DataFrame) -> DataFrame:
    rows = with_row_losses(oof, class_weight)
    return rows.groupBy("model").agg(
        F.sum("ce_weighted").alias("ce_sum"),
        (F.sum("ce_weighted") / F.sum("w_y")).alias("ce_mean"),
        F.avg("ce").alias("ce_plain"))


def focal_by_model(oof: DataFrame, gamma: float = 2.0) -> DataFrame:
    f = losses.focal(F.col("p_true"), gamma)
    return oof.groupBy("model").agg(F.avg(f).alias("focal_mean"), F.sum(f).alias("focal_sum"))


def focal_smoothed_by_model(oof: DataFrame, gamma: float = 2.0, smooth: float = 0.1) -> DataFrame:
    f = losses.focal_smoothed(F.col("probs"), F.col("jobflag") - 1, gamma, smooth)
    return oof.groupBy("model").agg(F.avg(f).alias("loss_mean"), F.sum(f).alias("loss_sum"))


def dice_by_model(oof: DataFrame, alpha: float = 2.0, gamma: float = 1.0) -> DataFrame:
    d = losses.dice(F.col("p_true"), alpha, gamma)
    return oof.groupBy("model").agg(F.avg(d).alias("dice_mean"), F.sum(d).alias("dice_sum"))


LOG_CLIP = 1e-15


def clipped_true_share(probs: Column, y0: Column) -> Column:
    """p_t after rescaling probs to sum 1, clipped to [1e-15, 1 - 1e-15]."""
    total = F.aggregate(probs, F.lit(0.0), lambda a, x: a + x)
    p_t = F.element_at(probs, (y0 + 1).cast("int")) / total
    return F.least(F.greatest(p_t, F.lit(LOG_CLIP)), F.lit(1.0 - LOG_CLIP))


def log_loss_by_model(oof: DataFrame, class_weight: DataFrame) -> DataFrame:
    """Log loss weighted by class (class_weight: jobflag, weight), and the plain mean."""
    rows = oof.join(F.broadcast(class_weight.select("jobflag", "weight")), "jobflag")
    nll = -F.log(clipped_true_share(F.col("probs"), F.col("jobflag") - 1))
    return rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum(F.col("weight") * nll) / F.sum("weight")).alias("log_loss"),
        F.avg(nll).alias("log_loss_unweighted"))


def training_log(scored: DataFrame) -> DataFrame:
    """run, name, value from scored rows (run, held_out, jobflag, probs), in one pass.

    train_loss is the mean of -ln p_true over a run's training side, valid_loss that
    over its held-out rows; valid_f1 (macro F1) and valid_acc are theirs too.
    """
    nll = -F.log(clipped_true_share(F.col("probs"), F.col("jobflag") - 1))
    sides = scored.withColumn("pred", pred_label(F.col("probs"))).groupBy("run", "held_out").agg(F.avg(nll).alias("loss"), *pair_counts())
    held = F.col("held_out")
    values = {"train_loss": F.when(~held, F.col("loss")), "valid_loss": F.when(held, F.col("loss")),
              "valid_f1": F.when(held, macro_f1_of_pairs()), "valid_acc": F.when(held, accuracy_of_pairs())}
    cells = F.array(*[F.struct(F.lit(name).alias("name"), value.alias("value")) for name, value in values.items()])
    return sides.select("run", F.inline(cells)).where(F.col("value").isNotNull())


TEMPERATURES = (0.1, 10.0)


def best_temperatures(oof: DataFrame, passes: int = 5, points: int = 32) -> dict[str, tuple[int, float, float, float]]:
    """For each model: rows, the temperature with the lowest mean of -ln p_true, that loss at 1, and at the temperature.

    Values are raised to the power 1 / temperature and rescaled to sum 1. The loss
    is convex in that power, so each pass over the rows tries some powers per model
    and the next one looks between the best one's neighbours.
    """
    spark = oof.sparkSession
    rows = keep(oof.select("model", "jobflag", "probs"), "temperature_rows")
    powers = {r["model"]: np.linspace(1 / TEMPERATURES[1], 1 / TEMPERATURES[0], points) for r in rows.select("model").distinct().collect()}
    tried: dict[str, dict[float, float]] = {name: {} for name in powers}
    n: dict[str, int] = {}
    for _ in range(passes if powers else 0):
        shared = spark.sparkContext.broadcast({name: np.append(own, 1.0) for name, own in powers.items()})

        def losses_of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for model, own in frame.groupby("model"):
                    logs = np.log(np.maximum(np.stack(own["probs"]), LOG_CLIP))
                    truth = logs[np.arange(len(own)), own["jobflag"].to_numpy(int) - 1]
                    scaled = shared.value[model][:, None, None] * logs
                    top = scaled.max(axis=2)
                    total = (np.log(np.exp(scaled - top[:, :, None]).sum(axis=2)) + top - shared.value[model][:, None] * truth).sum(axis=1)
                    yield pd.DataFrame({"model": model, "at": range(len(total)), "loss": total, "n": len(own)})

        parts = rows.mapInPandas(losses_of, "model string, at int, loss double, n long")
        for r in parts.groupBy("model", "at").agg(F.sum("loss").alias("loss"), F.sum("n").alias("n")).collect():
            n[r["model"]] = r["n"]
            tried[r["model"]][float(shared.value[r["model"]][r["at"]])] = r["loss"] / r["n"]
        for model, found in tried.items():
            every = sorted(found)
            at = every.index(min(every, key=found.get))
            powers[model] = np.linspace(every[max(0, at - 1)], every[min(len(every) - 1, at + 1)], points)
    out = {}
    for model, found in tried.items():
        best = min(found, key=lambda power: (found[power], abs(power - 1)))
        out[model] = n[model], 1 / best, found[1.0], found[best]
    return out


# Per-pair values summed over ids by model_agreement, in this order.
_PAIR_SUMS = ["n", "agree", "wrong", "sa", "sb", "saa", "sbb", "sab"]
_PAIR_SCHEMA = ("model_a string, model_b string, n bigint, agree bigint, agreement double, both_wrong bigint, "
                "corr_p_true double")


def model_agreement(oof: DataFrame) -> DataFrame:
    """Pairwise agreement of models on common ids.

    The models are a short list (collected once). Rows are gathered to one row
    per id holding each model's (pred, p_true), at most one per model. For every
    id one vector holds, per pair of models, the counts and p_true sums that
    the pair's statistics need (zero unless both models hold the id); Spark ML's
    Summarizer adds these vectors up in one aggregate that tasks combine before
    the shuffle, along with the per-pair minimum and maximum of p_true that tell
    a zero variance exactly. No row per (id, pair) is emitted, and the driver
    only turns the few summed numbers into one row per pair.
    """
    # Read twice (the model list, then the sums): computed once and kept.
    narrow = keep(oof.select("model", "id", "jobflag", "pred", "p_true"), "agreement_rows")
    return _agreement_rows(oof.sparkSession, narrow)


def _agreement_rows(spark, oof: DataFrame) -> DataFrame:
    models = [r["model"] for r in oof.select("model").distinct().orderBy("model").collect()]
    pairs = [(i, j) for i in range(len(models)) for j in range(i + 1, len(models))]
    if not pairs:
        return spark.createDataFrame([], _PAIR_SCHEMA)
    cols = [F.max(F.when(F.col("model") == m, F.struct("pred", "p_true"))).alias(f"_m{i}")
            for i, m in enumerate(models)]
    per_id = oof.groupBy("id").agg(F.max("jobflag").alias("jobflag"), *cols)
    held = per_id.select("jobflag", F.array(*[F.col(f"_m{i}") for i in range(len(models))]).alias("held"))
    index = F.array(*[F.array(F.lit(i + 1), F.lit(j + 1)) for i, j in pairs])
    inf = float("inf")

    def pair_values(x: Column) -> Column:
        a, b = x["a"], x["b"]
        both = a.isNotNull() & b.isNotNull()
        pa, pb = a["p_true"], b["p_true"]
        y = F.col("jobflag")

        def on_both(v: Column, other: float = 0.0) -> Column:
            return F.when(both, v.cast("double")).otherwise(F.lit(other))
        sums = [F.lit(1.0), (a["pred"] == b["pred"]).cast("double"),
                ((a["pred"] != y) & (b["pred"] != y)).cast("double"), pa, pb, pa * pa, pb * pb, pa * pb]
        return F.array(*[on_both(v) for v in sums], on_both(pa, inf), on_both(pb, inf),
                       on_both(pa, -inf), on_both(pb, -inf))

    matched = F.transform(index, lambda ij: F.struct(F.element_at("held", ij[0]).alias("a"),
                                                     F.element_at("held", ij[1]).alias("b")))
    values = held.select("jobflag", matched.alias("ab")).select(
        array_to_vector(F.flatten(F.transform("ab", pair_values))).alias("v"))
    width = len(_PAIR_SUMS) + 4
    summary = values.select(Summarizer.metrics("sum", "min", "max").summary(F.col("v")).alias("s")).select(
        vector_to_array("s.sum").alias("t"), vector_to_array("s.min").alias("lo"),
        vector_to_array("s.max").alias("hi"))
    names = F.array(*[F.struct(F.lit(models[i]).alias("model_a"), F.lit(models[j]).alias("model_b"),
                               F.lit(k * width + 1).alias("o")) for k, (i, j) in enumerate(pairs)])
    per_pair = summary.select("t", "lo", "hi", F.explode(names).alias("p"))
    o = F.col("p.o")
    v = {name: F.element_at("t", o + pos) for pos, name in enumerate(_PAIR_SUMS)}
    base = len(_PAIR_SUMS)
    flat_a = F.element_at("lo", o + base) == F.element_at("hi", o + base + 2)
    flat_b = F.element_at("lo", o + base + 1) == F.element_at("hi", o + base + 3)
    n = v["n"]
    cov = n * v["sab"] - v["sa"] * v["sb"]
    var_a, var_b = n * v["saa"] - v["sa"] * v["sa"], n * v["sbb"] - v["sb"] * v["sb"]
    corr = F.when((n >= 2) & ~flat_a & ~flat_b & (var_a > 0) & (var_b > 0),
                  F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(var_a * var_b))))
    return per_pair.where(n > 0).select(
        "p.model_a", "p.model_b", F.round(n).cast("long").alias("n"), F.round(v["agree"]).cast("long").alias("agree"),
        (F.round(v["agree"]) / F.round(n)).alias("agreement"), F.round(v["wrong"]).cast("long").alias("both_wrong"),
        corr.cast("double").alias("corr_p_true"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """First k rows per group by `order` (a window limit: Spark keeps k per group per task before the shuffle)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
