"""The prediction store: stored class probabilities of every model, run and split.

Loading collapses rows written twice (a run written again after a restart),
drops failed rows (null probabilities or a vector that is not four long), and
keeps one row per (model, run, split, id). Out-of-fold rows are then matched to
the accepted labels by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.functions.probs import N_CLASSES, argmax0, pred_label, softmax_of_log, value_at

STORE_KEY = ["model", "run", "split", "id"]
ALL_RUN = "A"
ALL_RUN_WEIGHT = 2.0


def usable(c_probs) -> F.Column:
    return c_probs.isNotNull() & (F.size(c_probs) == N_CLASSES)


def load_prediction_store(pred: DataFrame) -> DataFrame:
    """One row per store key with usable probs; the latest write wins, values unchanged.

    The four values are aggregated as plain numbers: Spark can then hash the keys
    instead of sorting the table, and combines repeated rows before the shuffle.
    """
    written = F.coalesce("written_at", F.lit("0001-01-01").cast(pred.schema["written_at"].dataType))
    values = [F.max_by(F.element_at("probs", j + 1), written).alias(f"_p{j}") for j in range(N_CLASSES)]
    return (pred.where(usable(F.col("probs")))
            .groupBy(*STORE_KEY).agg(F.max("written_at").alias("written_at"), *values)
            .select(*STORE_KEY, F.array(*[f"_p{j}" for j in range(N_CLASSES)]).alias("probs"), "written_at"))


def store_report(pred: DataFrame) -> DataFrame:
    """Per (model, run, split): all rows, rows kept, further rows of kept ids, failed rows."""
    per_key = pred.groupBy(*STORE_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(usable(F.col("probs")).cast("int")).alias("good"))
    return per_key.groupBy("model", "run", "split").agg(
        F.sum("rows").alias("n_rows"),
        F.sum((F.col("good") > 0).cast("long")).alias("n_kept"),
        F.sum(F.greatest(F.col("good") - 1, F.lit(0))).cast("long").alias("n_repeats"),
        F.sum(F.col("rows") - F.col("good")).cast("long").alias("n_failed"))


def missing_keys(present: DataFrame, ids: DataFrame, key_cols: list[str], raw: DataFrame) -> DataFrame:
    """(key_cols..., id): every id of `ids` that a key of the raw store has no row for in `present`.

    Keys whose rows all failed count too. The keys (models, or model and run) are a short list, so it travels
    as a literal; each id compares its own set of keys with it. No pairing of
    all ids with all keys is built, only the missing rows are emitted.
    """
    keys = [tuple(r) for r in raw.select(*key_cols).distinct().orderBy(*key_cols).collect()]
    key_type = "struct<" + ",".join(f"{c}:string" for c in key_cols) + ">"
    every = F.array(*[F.struct(*[F.lit(v).alias(c) for c, v in zip(key_cols, k)]) for k in keys]) \
        .cast(f"array<{key_type}>")
    have = present.groupBy("id").agg(F.collect_set(F.struct(*[F.col(c).cast("string").alias(c) for c in key_cols]))
                                     .alias("_have"))
    gaps = ids.select("id").distinct().join(have, "id", "left").select(
        "id", F.explode(F.array_except(every, F.coalesce("_have", F.array().cast(f"array<{key_type}>"))))
        .alias("k"))
    return gaps.select(*[F.col(f"k.{c}").alias(c) for c in key_cols], "id")


def missing_test_ids(store: DataFrame, test_ids: DataFrame, raw: DataFrame) -> DataFrame:
    """(model, run, id): test ids for which a (model, run) of the raw store has no usable row."""
    return missing_keys(store.where(F.col("split") == "test"), test_ids, ["model", "run"], raw)


def assemble_oof(store: DataFrame, labelled: DataFrame) -> DataFrame:
    """One out-of-fold row per (model, id of L): fold, jobflag, probs, pred, p_true, correct.

    When several runs hold the id, the smallest run wins.
    """
    run_number = F.coalesce(F.col("run").try_cast("int"), F.lit(2 ** 31 - 1))
    first_run = F.min(F.struct(run_number.alias("r"), F.col("run").alias("run"), F.col("probs"))).alias("m")
    per_id = (store.where(F.col("split") == "valid")
              .groupBy("model", "id").agg(first_run)
              .select("model", "id", F.col("m.run").try_cast("int").alias("fold"), F.col("m.probs").alias("probs")))
    joined = per_id.join(labelled.select("id", "jobflag"), "id")
    p_true = value_at(F.col("probs"), F.col("jobflag") - 1)
    return joined.select(
        "model", "id", "fold", "jobflag", "probs",
        pred_label(F.col("probs")).alias("pred"),
        p_true.alias("p_true"),
        (pred_label(F.col("probs")) == F.col("jobflag")).alias("correct"))


def missing_oof_ids(oof: DataFrame, labelled: DataFrame, raw: DataFrame) -> DataFrame:
    """(model, id): ids of L for which a model of the raw store has no out-of-fold row."""
    return missing_keys(oof.select("model", "id"), labelled, ["model"], raw)


def align_models(store: DataFrame, labelled: DataFrame) -> DataFrame:
    """id, jobflag (null when not in L), n_models, complete, over ids of L or of the valid rows."""
    valid = store.where(F.col("split") == "valid")
    n_models = valid.select(F.countDistinct("model")).first()[0]
    # (model, id) is unique in the store per run; count models per id on distinct pairs.
    per_id = valid.select("id", "model").distinct().groupBy("id").agg(F.count(F.lit(1)).alias("n_models"))
    both = per_id.join(labelled.select("id", "jobflag"), "id", "full")
    n = F.coalesce("n_models", F.lit(0))
    return both.select("id", "jobflag", n.cast("int").alias("n_models"),
                       ((n == F.lit(n_models)) & F.col("jobflag").isNotNull()).alias("complete"))


def run_weight(run: F.Column, all_weight: float = ALL_RUN_WEIGHT) -> F.Column:
    return F.when(run == ALL_RUN, F.lit(float(all_weight))).otherwise(F.lit(1.0))


def average_folds(store: DataFrame, all_weight: float = ALL_RUN_WEIGHT) -> DataFrame:
    """Per (model, id) of the test split: weighted mean of the run vectors.

    Fold runs weigh 1 and run 'A' `all_weight`; the divisor is the sum of the
    weights of the runs present for that (model, id).
    """
    test = store.where(F.col("split") == "test").withColumn("_w", run_weight(F.col("run"), all_weight))
    sums = [F.sum(F.col("_w") * F.element_at("probs", j + 1)).alias(f"_s{j}") for j in range(N_CLASSES)]
    agg = test.groupBy("model", "id").agg(F.count(F.lit(1)).cast("int").alias("n_runs"),
                                          F.sum("_w").alias("_wsum"), *sums)
    probs = F.array(*[F.col(f"_s{j}") / F.col("_wsum") for j in range(N_CLASSES)])
    return agg.select("model", "id", "n_runs", probs.alias("probs")).withColumn("pred", pred_label(F.col("probs")))


def argmax_labels(store: DataFrame) -> DataFrame:
    """Per store row: pred (1 + first largest position) and its probability."""
    return store.select(*STORE_KEY, pred_label(F.col("probs")).alias("pred"),
                        F.array_max("probs").alias("confidence"))


def softmax_logits(store: DataFrame) -> DataFrame:
    """Per store row: softmax of the stand-in logits ln(max(p, 1e-15))."""
    return store.select(*STORE_KEY, softmax_of_log(F.col("probs")).alias("probs"))


__all__ = ["load_prediction_store", "store_report", "assemble_oof", "align_models", "average_folds",
           "argmax_labels", "softmax_logits", "missing_test_ids", "missing_oof_ids", "argmax0"]
