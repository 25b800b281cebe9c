"""Streams stopped after part of their input and started again equal the batch jobs on all of it."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postsift.functions.text import clean_description, strip_html, words
from postsift.operators import epochs as ep
from postsift.operators import store as st
from postsift.sources import tables
from postsift.streaming import jobs
from tests.compare import rows_of_spark, same_multiset


def _split_source(src_file: str) -> tuple[str, list[str]]:
    """A new folder and the two halves of a parquet table, written there one at a time by the test."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    table = pq.read_table(src_file)
    half = table.num_rows // 2
    parts = [table.slice(0, half), table.slice(half)]
    names = []
    for i, part in enumerate(parts):
        tmp = os.path.join(tempfile.mkdtemp(prefix="stream-part-"), f"part-{i}.parquet")
        pq.write_table(part, tmp)
        names.append(tmp)
    return folder, names


def _arrive(folder: str, part: str) -> None:
    """Make one prepared file visible to the stream at once (a hard link to the finished file)."""
    os.link(part, os.path.join(folder, os.path.basename(part)))


def _two_runs(spark, src_file, run):
    folder, parts = _split_source(src_file)
    state = tempfile.mkdtemp(prefix="stream-state-")
    checkpoint, out = f"{state}/checkpoint", f"{state}/out"
    _arrive(folder, parts[0])
    run(spark, folder, checkpoint, out)
    _arrive(folder, parts[1])
    run(spark, folder, checkpoint, out)
    # A third start with nothing new must not change anything.
    return run(spark, folder, checkpoint, out)


def test_clean_stream_resumes_without_loss_or_repeats(spark, tiny):
    src = f"{tiny}/test_posts.parquet"
    got = _two_runs(spark, src, jobs.stream_clean_test_posts)
    want = tables.test_posts(spark, tiny).select(
        "id", clean_description(F.col("description")).alias("description"), "posted_at")
    cols = ["id", "description", "posted_at"]
    assert same_multiset(rows_of_spark(got, cols), rows_of_spark(want, cols))


def test_dedup_stream_equals_batch_load(spark, tiny):
    src = f"{tiny}/predictions.parquet"
    got = _two_runs(spark, src, jobs.stream_prediction_dedup)
    want = st.load_prediction_store(tables.predictions(spark, tiny))
    cols = ["model", "run", "split", "id", "probs", "written_at"]
    assert same_multiset(rows_of_spark(got, cols), rows_of_spark(want, cols))


def test_dedup_stream_keeps_the_latest_of_rewritten_rows(spark, tmp_path):
    schema = tables.PREDICTIONS
    day = [dt.datetime(2025, month, 1) for month in (1, 2, 3)]
    batches = [[("m", "0", "valid", 1, [0.1, 0.2, 0.3, 0.4], day[1]), ("m", "0", "valid", 2, [1.0, 0.0, 0.0, 0.0], day[0])],
               [("m", "0", "valid", 1, [0.4, 0.3, 0.2, 0.1], day[0]), ("m", "0", "valid", 2, [0.0, 1.0, 0.0, 0.0], day[2]),
                ("m", "0", "valid", 3, None, day[2])]]
    source = str(tmp_path / "source")
    for rows in batches:  # the second arrives after a stop
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        got = jobs.stream_prediction_dedup(spark, source, str(tmp_path / "checkpoint"), str(tmp_path / "out"))
    assert sorted((r.id, r.probs, r.written_at) for r in got.collect()) == [
        (1, [0.1, 0.2, 0.3, 0.4], day[1]), (2, [0.0, 1.0, 0.0, 0.0], day[2])]


def test_best_epoch_stream_equals_batch_choice(spark, tiny):
    src = f"{tiny}/metric_log.parquet"
    got = _two_runs(spark, src, jobs.stream_best_epoch)
    want = ep.select_checkpoint(ep.metric_log_resolved(tables.metric_log(spark, tiny)))
    cols = ["model", "run", "best_epoch", "best_loss", "last_epoch", "last_loss"]
    assert same_multiset(rows_of_spark(got, cols), rows_of_spark(want, cols))


def test_vocabulary_stream_counts_every_row_once(spark, tiny):
    src = f"{tiny}/test_posts.parquet"
    got = _two_runs(spark, src, jobs.stream_vocabulary_counts)
    texts = tables.test_posts(spark, tiny).select(
        F.monotonically_increasing_id().alias("row"),
        words(strip_html(clean_description(F.col("description")))).alias("w"))
    tokens = texts.select("row", F.explode("w").alias("token"))
    want = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("row").alias("docs"))
    cols = ["token", "n", "docs"]
    assert same_multiset(rows_of_spark(got, cols), rows_of_spark(want, cols))


def test_coverage_stream_counts_ids_per_run(spark, tiny):
    src = f"{tiny}/predictions.parquet"
    got = _two_runs(spark, src, jobs.stream_prediction_coverage)
    raw = tables.predictions(spark, tiny)
    want = raw.groupBy("model", "run", "split").agg(
        F.countDistinct(F.when(F.col("probs").isNotNull(), F.col("id"))).alias("n_ids"),
        F.count(F.lit(1)).alias("n_rows"))
    cols = ["model", "run", "split", "n_ids", "n_rows"]
    assert same_multiset(rows_of_spark(got, cols), rows_of_spark(want, cols))


def test_late_runs_stay_in_the_store(spark, tmp_path):
    """Files that arrive newest first, months apart, lose no run."""
    source = str(tmp_path / "source")
    for k, month in enumerate(("2025-06-02", "2025-06-01", "2025-01-05")):
        rows = spark.range(20).selectExpr(
            f"'m{k}' as model", "'0' as run", "'valid' as split", "id", "array(0.1D, 0.2D, 0.3D, 0.4D) as probs",
            f"timestamp'{month} 00:00:00' as written_at")
        rows.unionByName(rows).coalesce(1).write.mode("append").parquet(source)
        got = jobs.stream_prediction_dedup(spark, source, str(tmp_path / "ckpt"), str(tmp_path / "out"))
        assert got.count() == 20 * (k + 1)


def test_readers_go_on_from_the_last_compaction(spark, tmp_path):
    out, want = str(tmp_path / "out"), {}
    write = jobs.batch_folder_writer(out, ["k"], compact_every=3)
    assert jobs.latest_per_key(spark, out, ["k"], T.StructType.fromDDL("k int, v int")).count() == 0
    for batch in range(8):
        rows = [(k, 100 - 10 * batch + k) for k in range(batch % 4, 6)]
        for _ in range(1 + (batch in (2, 7))):  # written again after a restart
            write(spark.createDataFrame(rows, "k int, v int"), batch)
        want.update(rows)
        got = jobs.latest_per_key(spark, out, ["k"], T.StructType.fromDDL("k int, v int")).collect()
        assert len(got) == len(want) and {r.k: r.v for r in got} == want
    read = {r.f for r in jobs.emitted_rows(spark, out).select(F.input_file_name().alias("f")).distinct().collect()}
    assert {int(f.split("_batch=")[1].split("/")[0]) for f in read if "_batch=" in f} == {6, 7}
