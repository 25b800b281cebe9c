"""Exact row numbers inside large groups without one task per group.

A plain row_number() over a group sends the whole group to one task; with
four classes that is four tasks however large the data is, and a class holding
a third of all rows would sit in one of them. Here the group is cut into
buckets that are a prefix of the sort order (for example the top bits of a hash
that is also the sort key). Rows are numbered inside (group, bucket), and each
bucket's offset -- the rows of the group in earlier buckets -- comes from a
small count table. The result equals one row_number() over the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsift.session import keep

def two_level_rank_and_sizes(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str],
                             bucket: Column, rank_col: str = "rank") -> tuple[DataFrame, DataFrame]:
    """two_level_rank, plus the size of every group (group_cols, _size) from the same count table."""
    group_cols = list(group_cols)
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*group_cols).orderBy("_bucket") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(*group_cols, "_bucket",
                            (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    numbered = tagged.withColumn("_local", F.row_number().over(local))
    ranked = (numbered.join(offsets, [*group_cols, "_bucket"])
              .withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("long"))
              .drop("_bucket", "_offset", "_local"))
    sizes = counts.groupBy(*group_cols).agg(F.sum("_n").alias("_size"))
    return ranked, sizes


def two_level_rank(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str],
                   bucket: Column, rank_col: str = "rank") -> DataFrame:
    """Add `rank_col` = 1-based position of the row in its group, by order_cols.

    `bucket` must be non-decreasing along order_cols inside a group. The count
    table has at most (groups x distinct buckets) rows; Spark broadcasts it where
    it is small, and else merges it with the rows, which lie by bucket already.
    """
    return two_level_rank_and_sizes(df, group_cols, order_cols, bucket, rank_col)[0]


def id_bucket(df: DataFrame, group_cols: Sequence[str], id_col: str = "id", bits: int = 8) -> DataFrame:
    """Add `_id_bucket`: which of 2^bits about equally full ranges of its group's ids a row is in.

    Monotone in id inside a group, so it can drive two_level_rank ordered by id.
    The limits are approximate quantiles, so a few far-off ids don't crowd all
    others into one bucket. They are written once and read back: a second
    estimate could differ, and ranks counted with both would be wrong.
    """
    group_cols, n = list(group_cols), 1 << bits
    limits = keep(df.groupBy(*group_cols).agg(
        F.percentile_approx(id_col, [k / n for k in range(1, n)], 10 * n).alias("_limits")), "id_limits")
    # Binary search for the number of limits that the id has reached.
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(bits))])
    reached = F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(
        F.element_at("_limits", at + step) <= F.col(id_col), step).otherwise(0))
    return df.join(limits, group_cols).withColumn("_id_bucket", reached).drop("_limits")
