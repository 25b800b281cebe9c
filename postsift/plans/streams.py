"""Streaming jobs as named jobs: each reads its table folder as a stream to the end.

State and output live below the session's checkpoint folder, in a folder keyed
by the job and its input, so rerunning a job on the same input resumes it
instead of starting over.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.operators import folds as fold_ops
from postsift.operators import model as ml
from postsift.plans.learning import load_run_models, training_folds
from postsift.plans import scores, training
from postsift.plans import sql_parts as sp
from postsift.plans.postings import K_FOLDS
from postsift.session import job_folder, keep, run_folder, table_path
from postsift.sources import sinks
from postsift.streaming import jobs


def _folders(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    tag = hashlib.md5(source.encode()).hexdigest()[:16]
    base = job_folder(spark, "streams", job, tag)
    return f"{base}/checkpoint", f"{base}/out"


def stream_clean_test_posts(spark: SparkSession, table_dir: str) -> DataFrame:
    src = table_path(table_dir, "test_posts")
    return jobs.stream_clean_test_posts(spark, src, *_folders(spark, "clean_test_posts", src))


def stream_prediction_dedup(spark: SparkSession, table_dir: str) -> DataFrame:
    src = table_path(table_dir, "predictions")
    return jobs.stream_prediction_dedup(spark, src, *_folders(spark, "prediction_dedup", src))


def stream_prediction_coverage(spark: SparkSession, table_dir: str) -> DataFrame:
    src = table_path(table_dir, "predictions")
    return jobs.stream_prediction_coverage(spark, src, *_folders(spark, "prediction_coverage", src))


def stream_best_epoch(spark: SparkSession, table_dir: str) -> DataFrame:
    src = table_path(table_dir, "metric_log")
    return jobs.stream_best_epoch(spark, src, *_folders(spark, "best_epoch", src))


def stream_vocabulary_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    src = table_path(table_dir, "test_posts")
    return jobs.stream_vocabulary_counts(spark, src, *_folders(spark, "vocabulary_counts", src))


def stored_models(spark: SparkSession, table_dir: str, base: str) -> dict[str, PipelineModel]:
    """The run models of a scoring stream: the first complete stored set below base, else fitted now.

    A set counts once its `ready` record exists, which is written after every
    model of the set; a set left half-written by a crash is never read.
    """
    try:
        first = (spark.read.text(f"{base}/model_sets/*/ready").select(F.col("_metadata.file_path").alias("p"))
                 .orderBy("p").first())
    except AnalysisException:
        first = None
    if first is not None:
        return load_run_models(first["p"].rsplit("/ready/", 1)[0])
    set_dir = run_folder(spark, "model_set", f"{base}/model_sets")
    folds = keep(training_folds(spark, table_dir), "score_postings_folds")
    for run, model in ml.fit_runs(folds, K_FOLDS).items():
        model.write().save(f"{set_dir}/models/{run}")
    sinks.write_result_record(spark, {"runs": fold_ops.run_names(K_FOLDS)}, f"{set_dir}/ready")
    return load_run_models(set_dir)


def stream_score_postings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score test postings as a stream with stored run models (fitted once, on the first run)."""
    src = table_path(table_dir, "test_posts")
    checkpoint, out = _folders(spark, "score_postings", src)
    models = stored_models(spark, table_dir, checkpoint.rsplit("/", 1)[0])
    return jobs.stream_score_postings(spark, src, models, checkpoint, out)


# SQL statements (DuckDB, tables as views) of the final result of each stream
# once all input is processed: the batch result over the whole table.

STREAM_CLEAN_TEST_POSTS_SQL = ("SELECT id, " + sp.clean_sql("description") + " AS description, posted_at "
                               "FROM test_posts")

STREAM_PREDICTION_DEDUP_SQL = scores.LOAD_PREDICTION_STORE_SQL

STREAM_BEST_EPOCH_SQL = training.SELECT_CHECKPOINT_SQL

STREAM_VOCABULARY_COUNTS_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, """ + sp.words_sql(sp.strip_html_sql(sp.clean_sql("description"))) + """
           AS w FROM test_posts),
t AS (SELECT rid, unnest(w) AS token FROM r)
SELECT token, count(*) AS n, count(DISTINCT rid) AS docs FROM t GROUP BY token
"""

STREAM_PREDICTION_COVERAGE_SQL = """
SELECT model, run, split, count(DISTINCT CASE WHEN probs IS NOT NULL THEN id END) AS n_ids, count(*) AS n_rows,
       CAST(sum(CASE WHEN probs IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_null, max(written_at) AS last_written
FROM predictions GROUP BY model, run, split
"""
