"""Jobs on labelled and unlabelled postings: validation, cleaning, folds, weights.

Each job takes (spark, table_dir), reads the tables it needs from that folder
and returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.text import clean_description
from postsift.operators import folds as fold_ops
from postsift.operators import labelled as lab
from postsift.operators import weights as weight_ops
from postsift.plans import sql_parts as sp
from postsift.session import materialize, run_folder
from postsift.sources import sinks, tables

K_FOLDS = 4
FOLD_SEED = 3


def labelled_set(spark: SparkSession, table_dir: str) -> DataFrame:
    """The accepted labelled set L (raw description)."""
    return lab.accepted_labelled(tables.train_posts(spark, table_dir))


def fold_table(spark: SparkSession, table_dir: str, k: int = K_FOLDS, seed: int = FOLD_SEED) -> DataFrame:
    """id, description (cleaned), jobflag, fold for every id of L."""
    cleaned = lab.cleaned_labelled(tables.train_posts(spark, table_dir))
    return fold_ops.stratified_kfold(cleaned, k, seed).select("id", "description", "jobflag", "fold")


def clean_descriptions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every row of train_posts and test_posts with its description cleaned; repeats kept."""
    train = tables.train_posts(spark, table_dir).select(F.lit("train").alias("source"), "id", "description")
    test = tables.test_posts(spark, table_dir).select(F.lit("test").alias("source"), "id", "description")
    both = train.unionByName(test)
    return both.select("source", "id", clean_description(F.col("description")).alias("description"))


def validate_labelled_posts(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """id, posted_at, status ('ok', 'bad_label', 'no_text', 'repeat', 'superseded') per input row.

    The reader fails fast when train_posts does not have the expected schema.
    Every row with its status is written once to a new run folder; from it the
    accepted set L (`labelled`) and the rejected rows (`quarantine`, by status)
    are written, and the result is read back from the written rows.
    """
    run = run_folder(spark, "validate_labelled_posts", out_dir)
    checked = materialize(lab.checked_rows(tables.train_posts(spark, table_dir)), f"{run}/checked")
    sinks.write_table(checked.where(F.col("status") == lab.STATUS_OK).drop("status"), f"{run}/labelled")
    sinks.write_quarantine(checked.where(F.col("status") != lab.STATUS_OK), f"{run}/quarantine")
    return checked.select("id", "posted_at", "status")


def prepare_folds(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """The fold table: L with cleaned text and a stratified fold (k = 4, seed = 3).

    Written partitioned by fold to a new run folder (a read of one fold prunes
    the others), with the rows per fold and class next to it as `fold_report`.
    """
    run = run_folder(spark, "prepare_folds", out_dir)
    folds = fold_table(spark, table_dir)
    sinks.write_fold_table(folds, f"{run}/folds")
    folds = sinks.read_fold(spark, f"{run}/folds", folds.schema)
    sinks.write_table(fold_ops.fold_balance_report(folds, K_FOLDS), f"{run}/fold_report")
    return folds


def extend_fold_table(spark: SparkSession, table_dir: str, k: int = K_FOLDS, seed: int = FOLD_SEED, out_dir: str | None = None) -> DataFrame:
    """The stored fold table with a place for postings that came later: id, description, jobflag, fold, added.

    No stored posting moves, so earlier out-of-fold scores stay comparable. Written
    partitioned by fold to a new run folder.
    """
    stored = tables.fold_tables(spark, table_dir).where((F.col("k") == k) & (F.col("seed") == seed)).select("id", "fold")
    extended = fold_ops.extend_folds(lab.cleaned_labelled(tables.train_posts(spark, table_dir)), stored, k, seed)
    extended = extended.select("id", "description", "jobflag", "fold", "added")
    path = f"{run_folder(spark, 'extend_fold_table', out_dir)}/folds"
    sinks.write_fold_table(extended, path)
    return sinks.read_fold(spark, path, extended.schema)


def fold_balance_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows and class share per (fold, jobflag), zeros included."""
    folds = fold_table(spark, table_dir).select("id", "jobflag", "fold")
    return fold_ops.fold_balance_report(folds, K_FOLDS)


def cv_splits(spark: SparkSession, table_dir: str) -> DataFrame:
    """run, id, fold, role for runs 0..3 and A."""
    folds = fold_table(spark, table_dir).select("id", "fold")
    return fold_ops.cv_splits(folds, K_FOLDS)


def class_weights(spark: SparkSession, table_dir: str) -> DataFrame:
    """Balanced weights per run and class on each run's training side."""
    folds = fold_table(spark, table_dir).select("id", "jobflag", "fold")
    return weight_ops.class_weights(folds, K_FOLDS)


def sample_weights(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-row balanced weight of the row's class over L."""
    return weight_ops.sample_weights(labelled_set(spark, table_dir))


def class_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows of L per class with code and the largest class marked."""
    return weight_ops.class_counts(labelled_set(spark, table_dir), tables.class_names(spark, table_dir))


def debug_sample(spark: SparkSession, table_dir: str, n: int = 16) -> DataFrame:
    """The n smallest ids of L and of test_posts, cleaned (a top-n, not a sort of everything)."""
    labelled = labelled_set(spark, table_dir).orderBy("id").limit(n).select(
        F.lit("all").alias("set"), "id", "jobflag", clean_description(F.col("description")).alias("description"))
    test = tables.test_posts(spark, table_dir).dropDuplicates(["id"]).orderBy("id").limit(n).select(
        F.lit("test").alias("set"), "id", F.lit(None).cast("int").alias("jobflag"),
        clean_description(F.col("description")).alias("description"))
    return labelled.unionByName(test)


def repeated_postings_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Labelled ids exported more than once: rows, versions, and what changed."""
    train = tables.train_posts(spark, table_dir)
    # Versions are counted on a pre-aggregated table, so an id exported very
    # often is combined map-side before it reaches its reducer.
    versions = train.groupBy("id", "description", "jobflag", "posted_at").agg(F.count(F.lit(1)).alias("c"))
    per_id = versions.groupBy("id").agg(
        F.sum("c").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.countDistinct(F.coalesce(F.col("description"), F.lit("\u0000null"))).alias("_texts"),
        F.countDistinct("jobflag").alias("_labels"),
        F.max(F.col("jobflag").isNull().cast("int")).alias("_null_label"),
        F.min("posted_at").alias("first_at"),
        F.max("posted_at").alias("last_at"))
    # A null text counts as one more value (the sentinel above stands for it).
    text_changed = F.col("_texts") > 1
    return per_id.where(F.col("n_rows") > 1).select(
        "id", F.col("n_rows").cast("long"), F.col("n_versions").cast("long"),
        text_changed.alias("text_changed"),
        ((F.col("_labels") + F.col("_null_label")) > 1).alias("label_changed"),
        "first_at", "last_at")


# SQL statements (DuckDB, tables as views) stating what the jobs above return.

CLEAN_DESCRIPTIONS_SQL = f"""
SELECT 'train' AS source, id, {sp.clean_sql('description')} AS description FROM train_posts
UNION ALL
SELECT 'test' AS source, id, {sp.clean_sql('description')} AS description FROM test_posts
"""

LABEL_STATUS_SQL = """
WITH ordered AS (
  SELECT *, row_number() OVER (PARTITION BY id
    ORDER BY posted_at DESC, description DESC NULLS LAST, jobflag DESC NULLS LAST) AS rn
  FROM train_posts
),
k AS (SELECT id, description AS kd, jobflag AS kj, posted_at AS kp FROM ordered WHERE rn = 1)
SELECT o.id, o.posted_at,
  CASE WHEN o.rn = 1 THEN
         CASE WHEN o.jobflag IS NULL OR o.jobflag NOT BETWEEN 1 AND 4 THEN 'bad_label'
              WHEN o.description IS NULL THEN 'no_text' ELSE 'ok' END
       WHEN o.posted_at IS NOT DISTINCT FROM k.kp AND o.description IS NOT DISTINCT FROM k.kd
            AND o.jobflag IS NOT DISTINCT FROM k.kj THEN 'repeat'
       ELSE 'superseded' END AS status
FROM ordered o JOIN k USING (id)
"""

FOLD_TABLE_SQL = "WITH " + sp.FOLDS_CTE + "\nSELECT id, description, jobflag, fold FROM folds"

FOLD_BALANCE_SQL = "WITH " + sp.FOLDS_CTE + """
SELECT g.fold, g.jobflag, coalesce(c.n, 0) AS n,
       coalesce(c.n, 0) / nullif(sum(coalesce(c.n, 0)) OVER (PARTITION BY g.jobflag), 0) AS share
FROM (SELECT CAST(f.range AS INTEGER) AS fold, CAST(j.range AS INTEGER) AS jobflag
      FROM range(0, 4) f, range(1, 5) j) g
LEFT JOIN (SELECT fold, jobflag, count(*) AS n FROM folds GROUP BY ALL) c USING (fold, jobflag)
"""

CV_SPLITS_SQL = "WITH " + sp.FOLDS_CTE + """
SELECT r.run, f.id, f.fold,
       CASE WHEN r.run = CAST(f.fold AS VARCHAR) THEN 'valid' ELSE 'train' END AS role
FROM folds f, (SELECT unnest(['0', '1', '2', '3', 'A']) AS run) r
"""

CLASS_WEIGHTS_SQL = "WITH " + sp.FOLDS_CTE + """,
runs AS (SELECT unnest(['0', '1', '2', '3', 'A']) AS run),
nc AS (
  SELECT r.run, j.range AS jobflag,
         (SELECT count(*) FROM folds f WHERE f.jobflag = j.range
            AND (r.run = 'A' OR CAST(f.fold AS VARCHAR) <> r.run)) AS n_c
  FROM runs r, range(1, 5) j
)
SELECT run, CAST(jobflag AS INTEGER) AS jobflag, sum(n_c) OVER (PARTITION BY run) AS n, n_c,
       sum(n_c) OVER (PARTITION BY run) / nullif(4.0 * n_c, 0) AS weight
FROM nc
"""

SAMPLE_WEIGHTS_SQL = "WITH " + sp.LABELLED_CTE + "," + sp.WEIGHTS_CTE + "\nSELECT id, jobflag, weight FROM sw"

CLASS_COUNTS_SQL = "WITH " + sp.LABELLED_CTE + """,
c AS (SELECT cn.jobflag, cn.jobflag - 1 AS y, cn.code, (SELECT count(*) FROM L WHERE L.jobflag = cn.jobflag) AS n
      FROM class_names cn)
SELECT jobflag, y, code, n, n = max(n) OVER () AS is_max FROM c
"""

DEBUG_SAMPLE_SQL = "WITH " + sp.LABELLED_CTE + f"""
SELECT * FROM (SELECT 'all' AS set, id, jobflag, {sp.clean_sql('description')} AS description
               FROM L ORDER BY id LIMIT 16)
UNION ALL
SELECT * FROM (SELECT 'test' AS set, id, CAST(NULL AS INTEGER) AS jobflag,
                      {sp.clean_sql('description')} AS description
               FROM (SELECT DISTINCT ON (id) id, description FROM test_posts) ORDER BY id LIMIT 16)
"""

REPEATED_POSTINGS_SQL = """
SELECT id, count(*) AS n_rows,
       count(DISTINCT (coalesce(description, chr(0) || 'null'), coalesce(CAST(jobflag AS VARCHAR), 'null'),
                       posted_at)) AS n_versions,
       count(DISTINCT coalesce(description, chr(0) || 'null')) > 1 AS text_changed,
       count(DISTINCT coalesce(CAST(jobflag AS VARCHAR), 'null')) > 1 AS label_changed,
       min(posted_at) AS first_at, max(posted_at) AS last_at
FROM train_posts GROUP BY id HAVING count(*) > 1
"""
