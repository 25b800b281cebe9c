"""The store that all training runs share: class probabilities and the metric log, added to run by run.

Every addition writes new folders, one per table, and then a note that it is
complete. Readers take noted additions only, so they never see half a run, and
several runs may add at the same time. Nothing is replaced: of rows with the same
key the latest counts, as in the tables that the store adds to.

The store lies below the checkpoint folder, or where the session setting
`postsift.store.dir` says. With that setting, all jobs that read the tables
`predictions` and `metric_log` read the store's rows too.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postsift.session import job_folder

STORE_SETTING = "postsift.store.dir"
ADDITION = "addition"
NOTES = "complete"


def store_folder(spark: SparkSession) -> str:
    return (spark.conf.get(STORE_SETTING, None) or job_folder(spark, "store")).rstrip("/")


def add_run(spark: SparkSession, **tables: DataFrame) -> str:
    """Add what one run leaves behind, by table name; returns the name of the addition."""
    root, addition = store_folder(spark), f"run-{uuid.uuid4().hex}"
    for name, rows in tables.items():
        rows.write.mode("errorifexists").parquet(f"{root}/{name}/{ADDITION}={addition}")
    note = spark.range(1).select(F.current_timestamp().alias("added_at"))
    note.write.mode("errorifexists").parquet(f"{root}/{NOTES}/{ADDITION}={addition}")
    return addition


def added_rows(like: DataFrame, name: str) -> DataFrame:
    """All complete additions to a table, with the columns of `like`; no rows if there are none yet."""
    spark, root = like.sparkSession, store_folder(like.sparkSession)
    try:
        noted = spark.read.schema(f"{ADDITION} string").parquet(f"{root}/{NOTES}")
        schema = T.StructType([*like.schema.fields, T.StructField(ADDITION, T.StringType())])
        rows = spark.read.schema(schema).parquet(f"{root}/{name}")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return like.limit(0)
    return rows.join(noted.distinct(), ADDITION, "left_semi").select(*like.columns)


def with_added(table: DataFrame, name: str) -> DataFrame:
    """A table and, where the session names a store, what runs have added to it."""
    if not table.sparkSession.conf.get(STORE_SETTING, None):
        return table
    return table.unionByName(added_rows(table, name))
