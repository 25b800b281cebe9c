"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# handling, no web UI, and a disk-backed state store for streams.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (per-key counts, de-duplication, best epochs) on local
    # disk with RocksDB rather than on the JVM heap, so large state spills.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def get_spark(app_name: str = "postsift", master: str | None = None,
              shuffle_partitions: int | None = None, extra: dict | None = None,
              driver_memory: str | None = None) -> SparkSession:
    """Build (or reuse) a session with the library's defaults.

    In local mode the driver is the only JVM, so `driver_memory` sizes everything.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if driver_memory:
        conf["spark.driver.memory"] = driver_memory
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints and job output.

    ``spark.checkpoint.dir`` itself when set; else the folder that was given to
    ``SparkContext.setCheckpointDir``. Spark appends a random part to the latter
    in each session, which is cut off here: jobs that resume after a restart
    must find the same folder again.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        session_path = spark.sparkContext.getCheckpointDir()
        path = session_path.rstrip("/").rpartition("/")[0] if session_path else None
    if not path:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach")
    return path.rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder below the checkpoint root for one job's state or output."""
    return "/".join([checkpoint_root(spark), *[p.strip("/") for p in parts]])


def table_path(table_dir: str, name: str) -> str:
    """Location of one parquet table inside a table folder."""
    return os.path.join(table_dir, f"{name}.parquet")


def run_folder(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A new, unused folder for one run of a job.

    Below `out_dir` when given, else below the checkpoint root. The name holds
    the UTC start time and a random suffix, so runs never write over each other
    and nothing has to be deleted first.
    """
    base = out_dir.rstrip("/") if out_dir else job_folder(spark, "runs", job)
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    return f"{base}/{stamp}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write df as parquet to a new folder and return the table read back.

    Later steps read the written files instead of recomputing df, and a lost
    executor costs a re-read, not a rerun of the whole lineage.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # The written schema is given back to the reader, so partition columns keep
    # their types instead of being inferred from folder names.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def keep(df: DataFrame, name: str, partition_by: tuple[str, ...] = (), spread: int | None = None) -> DataFrame:
    """df computed once and written below the checkpoint folder, read back from there.

    Used where a job reads the same intermediate table several times (search
    rounds, model fits). Unlike an eager Dataset.checkpoint(), which runs the
    plan once to count and again to write, this runs it once; the lineage is
    cut at the written files either way. With `spread`, rows are dealt
    round-robin over that many files first, so a small table that feeds
    CPU-heavy work is still read by that many tasks.
    """
    spark = df.sparkSession
    if spread:
        df = df.repartition(spread)
    return materialize(df, run_folder(spark, name, job_folder(spark, "tables", name)), partition_by)
