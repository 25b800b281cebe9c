"""Clean a corpus of documents and mix it: each stage works on what the stage before kept."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.decontamination import find_contaminated
from postsift.llm.minhash_dedup import near_duplicates
from postsift.llm.mixing import mix_by_weight
from postsift.llm.secrets import without_secrets
from postsift.llm.toxicity import score_toxicity, train
from postsift.session import keep, table_path

# Documents without an id are numbered from here on while a stage works.
FIRST_KEY = 1 << 62


def with_keys(documents: DataFrame) -> DataFrame:
    """The documents with has_id, and as doc_id a number of its own for each row that has none."""
    # Written once, so that the numbers stay the same in every read.
    unnamed = keep(documents.where("doc_id is null").withColumn("doc_id", F.monotonically_increasing_id() + FIRST_KEY), "corpus/keys")
    return (documents.where("doc_id is not null").withColumn("has_id", F.lit(True))
            .unionByName(unnamed.withColumn("has_id", F.lit(False))))


def without_keys(keyed: DataFrame, *columns: str) -> DataFrame:
    return keyed.withColumn("doc_id", F.when(F.col("has_id"), F.col("doc_id"))).select(*columns)


def without(documents: DataFrame, find_rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that find_rejected() doesn't return; each without an id is judged by itself."""
    keyed = with_keys(documents)
    left = keyed.join(find_rejected(keyed).select("doc_id").distinct(), "doc_id", "left_anti")
    return without_keys(left, *documents.columns)


def drop_toxic(spark: SparkSession, documents: DataFrame, table_dir: str) -> DataFrame:
    """Documents below the toxicity threshold of their language, learned from all of `labels` that they have."""
    model = train(documents, spark.read.parquet(table_path(table_dir, "labels")))
    return without(documents, lambda keyed: score_toxicity(keyed, model).where("toxic"))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, table_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are alike at 80 %."""
    return without(documents, lambda keyed: near_duplicates(keyed).where("not kept"))


def drop_contaminated(spark: SparkSession, documents: DataFrame, table_dir: str) -> DataFrame:
    """Documents without passages of `benchmark`; wording that many documents have is no sign of one."""
    benchmark = spark.read.parquet(table_path(table_dir, "benchmark"))
    return without(documents, lambda keyed: find_contaminated(keyed, benchmark).where("telling"))


def redact_secrets(spark: SparkSession, documents: DataFrame, table_dir: str) -> DataFrame:
    """All documents, with secrets replaced in their texts."""
    columns = {"text": without_secrets("text")}
    return documents.withColumns(columns).withColumn("n_chars", F.length("text").cast("long")).select(*documents.columns)


def mix(spark: SparkSession, documents: DataFrame, table_dir: str) -> DataFrame:
    """The documents of the mixture, with the number of words it takes of each."""
    keyed = with_keys(documents)
    taken = mix_by_weight(keyed).where("taken > 0").groupBy("doc_id").agg(F.max("taken").alias("words_taken"))
    return without_keys(keyed.join(taken, "doc_id"), *documents.columns, "words_taken")


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("secrets", redact_secrets),
    ("mixture", mix),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each result is written below the checkpoint folder and read again."""
    documents = spark.read.parquet(table_path(table_dir, "documents"))
    for name, stage in STAGES:
        documents = keep(stage(spark, documents, table_dir), f"corpus/{name.replace(' ', '-')}")
    return documents
