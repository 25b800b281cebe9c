"""Sinks: the fold table, submissions, the prediction store, the metric log and result records.

Every writer takes its destination as an argument. Writers of whole outputs
expect a new folder (see `session.run_folder`) and never replace an existing
one; writers of logs and of the prediction store append, and their rows carry
a timestamp so a rerun can be told apart.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_fold_table(folds: DataFrame, path: str) -> None:
    """The fold table as parquet partitioned by fold (reads of one fold prune the rest)."""
    folds.write.mode("errorifexists").partitionBy("fold").parquet(path)


def read_fold(spark: SparkSession, path: str, schema: T.StructType, fold: int | None = None) -> DataFrame:
    """A written fold table, or one fold of it; `schema` is that of the rows written, of which there may be none."""
    df = spark.read.schema(schema).parquet(path).select(*schema.names)
    return df if fold is None else df.where(F.col("fold") == fold)


def write_submission(df: DataFrame, path: str) -> None:
    """CSV of id, label without header or index, sorted by id.

    The sort is a range-partitioned shuffle: part files in name order hold
    ascending id ranges, so reading them in order gives the sorted file.
    """
    df.select("id", "label").orderBy("id").write.mode("errorifexists").option("header", False).csv(path)


def append_predictions(df: DataFrame, path: str) -> None:
    """Append (model, run, split, id, probs, written_at) rows to the store, partitioned by model and split."""
    cols = ["model", "run", "split", "id", "probs", "written_at"]
    df.select(*cols).write.mode("append").partitionBy("model", "split").parquet(path)


def append_metric_log(df: DataFrame, path: str) -> None:
    """Append (model, run, epoch, step, name, value, logged_at) rows to the metric log."""
    cols = ["model", "run", "epoch", "step", "name", "value", "logged_at"]
    df.select(*cols).write.mode("append").parquet(path)


def write_result_record(spark: SparkSession, record: dict, path: str) -> None:
    """One JSON record (models, objective, method, weights, score ...) written as a single-row table."""
    spark.createDataFrame([(json.dumps(record, sort_keys=True),)], "record string") \
        .coalesce(1).write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str) -> None:
    """A report or table as parquet in a new folder."""
    df.write.mode("errorifexists").parquet(path)


def write_quarantine(df: DataFrame, path: str) -> None:
    """Rejected rows with their status, partitioned by status."""
    df.write.mode("errorifexists").partitionBy("status").parquet(path)
