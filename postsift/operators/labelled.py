"""Labelled postings: one kept row per id, quarantine reasons, the accepted set.

The kept row of an id is its latest export (greatest posted_at); ties go to the
greatest description and then the greatest jobflag, nulls lowest. Exact copies
are interchangeable. Choosing it is a max over a struct, a partial aggregation,
so an id exported many times never gathers in one task before the combine.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.functions.text import clean_description

N_CLASSES = 4
STATUS_OK = "ok"


def valid_label(c: Column) -> Column:
    """True when a jobflag is one of the four classes."""
    return c.isNotNull() & c.between(1, N_CLASSES)


def kept_rows(train: DataFrame) -> DataFrame:
    """One row per id: the kept export (id, description, jobflag, posted_at)."""
    latest = F.max(F.struct("posted_at", "description", "jobflag")).alias("k")
    return train.groupBy("id").agg(latest).select("id", "k.description", "k.jobflag", "k.posted_at")


def accepted_labelled(train: DataFrame) -> DataFrame:
    """The accepted labelled set L: kept rows with a valid label and a non-null text."""
    kept = kept_rows(train)
    return kept.where(valid_label(F.col("jobflag")) & F.col("description").isNotNull())


def with_row_identity(train: DataFrame) -> DataFrame:
    """Add `_row`: the row's file and its index in that file.

    It tells exact copies apart and does not depend on how the scan is split,
    so every evaluation of a plan picks the same copy. Rows that do not come
    from a file scan fall back to a generated id.
    """
    try:
        return train.withColumn("_row", F.struct(F.col("_metadata.file_path").alias("f"),
                                                 F.col("_metadata.row_index").alias("i")))
    except AnalysisException:
        return train.withColumn("_row", F.struct(F.lit("").alias("f"),
                                                 F.monotonically_increasing_id().alias("i")))


def _with_status(train: DataFrame) -> DataFrame:
    rows = with_row_identity(train)
    winner = F.max(F.struct("posted_at", "description", "jobflag", "_row")).alias("k")
    kept = rows.groupBy("id").agg(winner)
    joined = rows.join(kept, "id")
    is_kept = F.col("_row") == F.col("k._row")
    same = (F.col("posted_at").eqNullSafe(F.col("k.posted_at"))
            & F.col("description").eqNullSafe(F.col("k.description"))
            & F.col("jobflag").eqNullSafe(F.col("k.jobflag")))
    status = (F.when(is_kept & ~valid_label(F.col("jobflag")), "bad_label")
              .when(is_kept & F.col("description").isNull(), "no_text")
              .when(is_kept, STATUS_OK)
              .when(same, "repeat")
              .otherwise("superseded"))
    return joined.select("id", "description", "jobflag", "posted_at", status.alias("status"))


def checked_rows(train: DataFrame) -> DataFrame:
    """Every input row with all its columns and its status."""
    return _with_status(train)


def cleaned_labelled(train: DataFrame) -> DataFrame:
    """L with its description cleaned: id, description, jobflag."""
    return accepted_labelled(train).select(
        "id", clean_description(F.col("description")).alias("description"), "jobflag")
