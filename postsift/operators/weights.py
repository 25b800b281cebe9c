"""Class counts and balanced class weights n / (C * n_c).

Weights are computed on count tables (one row per run and class), never on the
rows themselves; only the final per-row join touches the data, and the table
it joins has one row per class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsift.operators.folds import fold_class_counts, run_names

N_CLASSES = 4


def class_counts(labelled: DataFrame, classes: DataFrame) -> DataFrame:
    """jobflag, y, code, n (0 when none), is_max -- one row per class of `classes`."""
    counts = labelled.groupBy("jobflag").agg(F.count(F.lit(1)).alias("n"))
    out = classes.join(F.broadcast(counts), "jobflag", "left").select(
        "jobflag", (F.col("jobflag") - 1).alias("y"), "code", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    return out.withColumn("is_max", F.col("n") == F.max("n").over(Window.partitionBy()))


def class_weights(folds: DataFrame, k: int = 4, n_classes: int = N_CLASSES) -> DataFrame:
    """run, jobflag, n, n_c, weight = n / (C * n_c) on the training side of each run.

    Run 'A' trains on every row. weight is null when n_c is 0.
    """
    per_fold = fold_class_counts(folds, k, n_classes)
    runs = F.array(*[F.lit(r) for r in run_names(k)])
    expanded = per_fold.select(F.explode(runs).alias("run"), "fold", "jobflag", "n")
    train_side = expanded.where((F.col("run") == "A") | (F.col("run") != F.col("fold").cast("string")))
    n_c = train_side.groupBy("run", "jobflag").agg(F.sum("n").cast("long").alias("n_c"))
    n = F.sum("n_c").over(Window.partitionBy("run"))
    weight = F.try_divide(n.cast("double"), (F.lit(n_classes) * F.col("n_c")).cast("double"))
    return n_c.select("run", "jobflag", n.cast("long").alias("n"), "n_c", weight.alias("weight"))


def all_rows_weights(labelled: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """jobflag, weight over all labelled rows (classes that occur)."""
    counts = labelled.groupBy("jobflag").agg(F.count(F.lit(1)).alias("n_c"))
    n = F.sum("n_c").over(Window.partitionBy())
    return counts.select("jobflag", (n / (F.lit(n_classes) * F.col("n_c"))).cast("double").alias("weight"))


def sample_weights(labelled: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """id, jobflag, weight = n / (C * n_c) of the row's class over all labelled rows."""
    return labelled.select("id", "jobflag").join(F.broadcast(all_rows_weights(labelled, n_classes)), "jobflag") \
        .select("id", "jobflag", "weight")
