"""Schemas of the project's tables and readers that fail fast on a mismatch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postsift.session import table_path
from postsift.sources.runs import with_added


class SchemaMismatch(ValueError):
    """A file does not hold the columns and types a reader expects."""


TRAIN_POSTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("jobflag", T.IntegerType()),
    T.StructField("posted_at", T.TimestampType()),
])

TEST_POSTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("posted_at", T.TimestampType()),
])

PREDICTIONS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("run", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("probs", T.ArrayType(T.DoubleType())),
    T.StructField("written_at", T.TimestampType()),
])

METRIC_LOG = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("run", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("step", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
])

CLASS_NAMES = T.StructType([
    T.StructField("jobflag", T.IntegerType()),
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
])

THESAURUS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("synonyms", T.ArrayType(T.StringType())),
])

GRID_SPECS = T.StructType([
    T.StructField("grid", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("entry", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("vals", T.ArrayType(T.StringType())),
])

FOLD_TABLES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("seed", T.IntegerType()),
    T.StructField("fold", T.IntegerType()),
])

SCHEMAS = {
    "train_posts": TRAIN_POSTS,
    "test_posts": TEST_POSTS,
    "predictions": PREDICTIONS,
    "metric_log": METRIC_LOG,
    "class_names": CLASS_NAMES,
    "thesaurus": THESAURUS,
    "grid_specs": GRID_SPECS,
    "fold_tables": FOLD_TABLES,
}


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    def simple(dt: T.DataType) -> str:
        # Nullability of array elements is not checked.
        if isinstance(dt, T.ArrayType):
            return f"array<{simple(dt.elementType)}>"
        return dt.simpleString()
    return [(f.name.lower(), simple(f.dataType)) for f in schema.fields]


def check_schema(df: DataFrame, expected: T.StructType, what: str) -> DataFrame:
    """Raise SchemaMismatch unless df has exactly the expected columns and types."""
    got, want = _shape(df.schema), _shape(expected)
    if got != want:
        raise SchemaMismatch(f"{what}: expected {want}, found {got}")
    return df


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read one parquet table, checking the file's own schema first (footer only)."""
    df = spark.read.parquet(path)
    return check_schema(df, schema, path)


def read_named(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read a project table by name from a folder of parquet tables."""
    return read_table(spark, table_path(table_dir, name), SCHEMAS[name])


def train_posts(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_named(spark, table_dir, "train_posts")


def test_posts(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_named(spark, table_dir, "test_posts")


def predictions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stored probabilities; with those that runs have added, where the session names their store."""
    return with_added(read_named(spark, table_dir, "predictions"), "predictions")


def metric_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """The metric log; with what runs have added, where the session names their store."""
    return with_added(read_named(spark, table_dir, "metric_log"), "metric_log")


def class_names(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_named(spark, table_dir, "class_names")


def thesaurus(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_named(spark, table_dir, "thesaurus")


def grid_specs(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_named(spark, table_dir, "grid_specs")


def fold_tables(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_named(spark, table_dir, "fold_tables")


def _csv_reader(spark: SparkSession, schema: T.StructType):
    """CSV with a header that must name the schema's columns; quoted fields may span lines."""
    return (spark.read.schema(schema).option("header", True).option("enforceSchema", False)
            .option("multiLine", True).option("escape", '"').option("mode", "FAILFAST"))


LABELLED_CSV = T.StructType([f for f in TRAIN_POSTS.fields if f.name != "posted_at"])
UNLABELLED_CSV = T.StructType([f for f in TEST_POSTS.fields if f.name != "posted_at"])


def read_labelled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Labelled postings from CSV (id, description, jobflag) in the train_posts layout.

    A CSV export carries no export time, so posted_at is null; the kept row of
    an id repeated in the file is then chosen by description and jobflag.
    """
    rows = _csv_reader(spark, LABELLED_CSV).csv(path)
    return rows.withColumn("posted_at", F.lit(None).cast("timestamp")).select(*TRAIN_POSTS.names)


def read_unlabelled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Unlabelled postings from CSV (id, description) in the test_posts layout, posted_at null."""
    rows = _csv_reader(spark, UNLABELLED_CSV).csv(path)
    return rows.withColumn("posted_at", F.lit(None).cast("timestamp")).select(*TEST_POSTS.names)
