"""Structured Streaming versions of the jobs, restart-safe.

Each stream keeps its progress and state in a checkpoint folder, so a stop and
restart neither loses nor repeats input. Appending streams use the parquet file
sink (exactly-once through its commit log). Streams whose results change as
data arrives (running counts, best epochs) emit updated rows per micro-batch;
each micro-batch is written to its own folder, replacing it when a batch is
replayed, and readers keep the row of the latest batch per key.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from postsift.functions.probs import pred_label
from postsift.functions.text import clean_description, strip_html, words
from postsift.operators import model as ml
from postsift.operators.epochs import ALL_RUN
from postsift.operators.store import STORE_KEY, load_prediction_store
from postsift.sources.tables import METRIC_LOG, PREDICTIONS, TEST_POSTS

BATCH_COL = "_batch"
ATTEMPT_COL = "_attempt"
COMPACTED = "-compacted"
COMPACT_EVERY = 50


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int = 500) -> DataFrame:
    """A parquet file stream with a fixed schema.

    `path` is a folder that receives files, or one file: then its folder is
    watched for files of that name only.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_available(df: DataFrame, checkpoint: str, out: str, mode: str = "append",
                  batch_writer=None) -> None:
    """Process everything available now, then stop; progress is kept in `checkpoint`."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode).trigger(availableNow=True)
    if batch_writer is None:
        query = writer.format("parquet").option("path", out).start()
    else:
        query = writer.foreachBatch(batch_writer).start()
    query.awaitTermination()


def batch_folder_writer(out: str, keys: list[str], compact_every: int = COMPACT_EVERY):
    """foreachBatch function writing micro-batch b to a new folder out/_batch=b/_attempt=<random>.

    A micro-batch replayed after a restart holds the same rows as before (same
    input offsets, same state version), so a second attempt adds copies of rows
    already written; readers keep one row per key and nothing is ever deleted.
    After every `compact_every` micro-batches the latest row of each key is written
    to a folder beside `out`, from which readers go on.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{out}/{BATCH_COL}={batch_id}/{ATTEMPT_COL}={uuid.uuid4().hex}")
        if (batch_id + 1) % compact_every == 0:
            spark, attempt = batch.sparkSession, uuid.uuid4().hex
            latest_rows(emitted_rows(spark, out), keys).write.mode("errorifexists").parquet(f"{out}{COMPACTED}/{attempt}")
            # Readers only know the folders that are noted, and so complete.
            note = spark.range(1).select(F.lit(batch_id).alias(BATCH_COL), F.lit(attempt).alias(ATTEMPT_COL))
            note.write.mode("append").parquet(f"{out}{COMPACTED}-notes")
    return write


def read_if_any(spark: SparkSession, path: str) -> DataFrame | None:
    """A parquet table, or None where nothing has been written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def emitted_rows(spark: SparkSession, out: str) -> DataFrame | None:
    """What micro-batches wrote, with their number; for those before the last compaction only its rows."""
    rows, notes = read_if_any(spark, out), read_if_any(spark, f"{out}{COMPACTED}-notes")
    if rows is None:
        return None
    rows = rows.drop(ATTEMPT_COL)
    if notes is None:
        return rows
    last = notes.agg(F.max(F.struct(BATCH_COL, ATTEMPT_COL)).alias("n")).select("n.*").first()
    compacted = spark.read.parquet(f"{out}{COMPACTED}/{last[ATTEMPT_COL]}")
    return rows.where(F.col(BATCH_COL) > last[BATCH_COL]).unionByName(compacted.withColumn(BATCH_COL, F.lit(last[BATCH_COL])))


def latest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """For each key the row of the latest micro-batch."""
    cols = [c for c in rows.columns if c not in keys and c != BATCH_COL]
    latest = F.max(F.struct(F.col(BATCH_COL), *[F.col(c) for c in cols])).alias("_latest")
    return rows.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in cols])


def latest_per_key(spark: SparkSession, out: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Rows of the latest micro-batch per key from a batch-folder table; none before the first micro-batch."""
    rows = emitted_rows(spark, out)
    return spark.createDataFrame([], schema) if rows is None else latest_rows(rows, keys)


# Cleaning test postings as they arrive.

def clean_test_posts_stream(source: DataFrame) -> DataFrame:
    return source.select("id", clean_description(F.col("description")).alias("description"), "posted_at")


def stream_clean_test_posts(spark: SparkSession, source_path: str, checkpoint: str, out: str) -> DataFrame:
    run_available(clean_test_posts_stream(read_stream(spark, source_path, TEST_POSTS)), checkpoint, out)
    return spark.read.parquet(out)


# De-duplicating stored probabilities.

def prediction_dedup_stream(source: DataFrame) -> DataFrame:
    """The latest usable row per store key so far, in whatever order runs arrive (update mode).

    The state holds every key seen, split over the shuffle partitions and kept
    on disk. A watermark would bound it, but would also drop whole runs that
    arrive later than newer ones.
    """
    return load_prediction_store(source)


def stream_prediction_dedup(spark: SparkSession, source_path: str, checkpoint: str, out: str) -> DataFrame:
    run_available(prediction_dedup_stream(read_stream(spark, source_path, PREDICTIONS)), checkpoint, out, "update",
                  batch_folder_writer(out, STORE_KEY))
    return latest_per_key(spark, out, STORE_KEY, PREDICTIONS).select(*PREDICTIONS.names)


# Run coverage of the prediction store.

COVERAGE_KEY_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("run", T.StringType()),
    T.StructField("split", T.StringType()), T.StructField("id", T.LongType()),
    T.StructField("rows", T.LongType()), T.StructField("nulls", T.LongType()),
    T.StructField("good", T.LongType()), T.StructField("last_written", T.TimestampType()),
])


def coverage_stream(source: DataFrame) -> DataFrame:
    """Running per-key counts (state per store key), emitted in update mode."""
    return source.groupBy(*STORE_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("probs").isNull().cast("long")).alias("nulls"),
        F.sum(F.col("probs").isNotNull().cast("long")).alias("good"),
        F.max("written_at").alias("last_written"))


def coverage_rollup(per_key: DataFrame) -> DataFrame:
    return per_key.groupBy("model", "run", "split").agg(
        F.sum((F.col("good") > 0).cast("long")).alias("n_ids"),
        F.sum("rows").cast("long").alias("n_rows"),
        F.sum("nulls").cast("long").alias("n_null"),
        F.max("last_written").alias("last_written"))


def stream_prediction_coverage(spark: SparkSession, source_path: str, checkpoint: str, out: str) -> DataFrame:
    run_available(coverage_stream(read_stream(spark, source_path, PREDICTIONS)), checkpoint, out, "update",
                  batch_folder_writer(out, STORE_KEY))
    return coverage_rollup(latest_per_key(spark, out, STORE_KEY, COVERAGE_KEY_SCHEMA))


# Best checkpoint epoch per run from the epoch log.

BEST_EPOCH_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("run", T.StringType()),
    T.StructField("best_epoch", T.IntegerType()), T.StructField("best_loss", T.DoubleType()),
    T.StructField("last_epoch", T.IntegerType()), T.StructField("last_loss", T.DoubleType()),
])
# What the state function emits: the result plus a flag for a NaN last loss,
# since a NaN in a pandas frame reaches Spark as null.
BEST_EPOCH_EMIT_SCHEMA = T.StructType(BEST_EPOCH_SCHEMA.fields + [T.StructField("last_nan", T.BooleanType())])
EPOCH_STATE_SCHEMA = T.StructType([T.StructField("epochs", T.StringType())])


def _track_best(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Per (model, run): keep the latest (logged_at, loss) of every epoch; emit best and last."""
    epochs = json.loads(state.get[0]) if state.exists else {}
    for pdf in batches:
        for epoch, logged, value in zip(pdf["epoch"], pdf["logged_at"], pdf["value"]):
            stamp = pd.Timestamp(logged).value
            old = epochs.get(str(int(epoch)))
            if old is None or stamp >= old[0]:
                epochs[str(int(epoch))] = [stamp, float(value)]
    state.update((json.dumps(epochs),))
    items = sorted((int(e), v[1]) for e, v in epochs.items())
    finite = [(loss, e) for e, loss in items if loss == loss]
    best_loss, best_epoch = min(finite) if finite else (None, None)
    last_epoch, last_loss = items[-1]
    yield pd.DataFrame([{"model": key[0], "run": key[1], "best_epoch": best_epoch, "best_loss": best_loss,
                         "last_epoch": last_epoch, "last_loss": last_loss, "last_nan": last_loss != last_loss}])


def best_epoch_stream(source: DataFrame) -> DataFrame:
    losses = source.where(F.col("name") == F.when(F.col("run") == ALL_RUN, "train_loss").otherwise("valid_loss"))
    return losses.select("model", "run", "epoch", "logged_at", "value").groupBy("model", "run").applyInPandasWithState(
        _track_best, BEST_EPOCH_EMIT_SCHEMA, EPOCH_STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def stream_best_epoch(spark: SparkSession, source_path: str, checkpoint: str, out: str) -> DataFrame:
    run_available(best_epoch_stream(read_stream(spark, source_path, METRIC_LOG)), checkpoint, out, "update",
                  batch_folder_writer(out, ["model", "run"]))
    latest = latest_per_key(spark, out, ["model", "run"], BEST_EPOCH_EMIT_SCHEMA)
    last_loss = F.when(F.col("last_nan"), F.lit(float("nan"))).otherwise(F.col("last_loss"))
    return latest.withColumn("last_loss", last_loss).select(*BEST_EPOCH_SCHEMA.names)


# Running word counts of unlabelled postings.

VOCAB_COUNT_SCHEMA = T.StructType([
    T.StructField("token", T.StringType()), T.StructField("n", T.LongType()), T.StructField("docs", T.LongType()),
])


def vocabulary_count_stream(source: DataFrame) -> DataFrame:
    """Running occurrences and containing rows per word (state per word).

    Each row's words are sorted, so the first of a run of equal words marks one
    containing row without any per-row aggregation.
    """
    ws = source.select(F.array_sort(words(strip_html(clean_description(F.col("description"))))).alias("w"))
    tokens = ws.select(F.posexplode("w").alias("p", "token"), "w")
    first = (F.col("p") == 0) | (F.element_at("w", F.col("p")) != F.col("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.sum(first.cast("long")).alias("docs"))


def stream_vocabulary_counts(spark: SparkSession, source_path: str, checkpoint: str, out: str) -> DataFrame:
    run_available(vocabulary_count_stream(read_stream(spark, source_path, TEST_POSTS)), checkpoint, out, "update",
                  batch_folder_writer(out, ["token"]))
    return latest_per_key(spark, out, ["token"], VOCAB_COUNT_SCHEMA).select("token", "n", "docs")


# Scoring arriving postings with stored run models.

def score_stream(source: DataFrame, models: dict[str, PipelineModel]) -> DataFrame:
    rows = ml.with_tokens(source.select("id", "posted_at",
                                        strip_html(clean_description(F.col("description"))).alias("text")))
    scored = ml.score_columns(models, rows.select("id", "posted_at", "tokens"))
    return scored.select("id", "posted_at", "probs", pred_label(F.col("probs")).alias("label"))


def stream_score_postings(spark: SparkSession, source_path: str, models: dict[str, PipelineModel],
                          checkpoint: str, out: str) -> DataFrame:
    run_available(score_stream(read_stream(spark, source_path, TEST_POSTS), models), checkpoint, out)
    return spark.read.parquet(out)
