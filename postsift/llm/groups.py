"""Pair searches inside groups of any size, and connected components of links."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.session import keep


def tiles(members: DataFrame, key: str, member: str, limit: int) -> DataFrame:
    """Split groups into tiles whose pairs together are all pairs of the group.

    Rows with the same `key` form a group; groups of one row have no pair and go.
    A group of more than `limit` rows is cut into blocks by the hash of `member`,
    and each pair of blocks becomes a tile, so no task holds more than about
    2 x limit rows of a group, however large it is. Adds the columns `tile`,
    `block` and `across` (true: only pairs of different blocks belong to the tile).
    """
    sizes = members.groupBy(F.col(key)).agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    split = (members.join(sizes, key)
             .withColumn("blocks", F.ceil(F.col("group_size") / F.lit(limit)).cast("int"))
             .withColumn("block", F.pmod(F.xxhash64(F.lit(7), F.col(member)), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    return (split.withColumn("tile", F.xxhash64(F.col(key), low, high))
            .withColumn("across", low < high)
            .drop("group_size", "blocks", "other"))


def by_tile(rows: DataFrame, member: str) -> DataFrame:
    """Rows dealt out and sorted by tile, ready for whole_groups()."""
    return rows.repartition("tile").sortWithinPartitions("tile", member)


def whole_groups(frames: Iterable[pd.DataFrame], key: str = "tile") -> Iterator[pd.DataFrame]:
    """The groups of a partition sorted by `key`, one frame each, whatever the batch borders."""
    rest = None
    for frame in frames:
        if rest is not None:
            frame = pd.concat([rest, frame], ignore_index=True)
        if frame.empty:
            continue
        values = frame[key].to_numpy()
        cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
        for start, end in zip([0, *cuts[:-1]], cuts):
            yield frame.iloc[start:end]
        rest = frame.iloc[cuts[-1]:] if len(cuts) else frame
    if rest is not None and len(rest):
        yield rest


def in_tile(group: pd.DataFrame) -> np.ndarray:
    """Which pairs of the rows of a tile belong to it: a symmetric boolean matrix."""
    if group["across"].iloc[0]:
        block = group["block"].to_numpy()
        return block[:, None] != block[None, :]
    return ~np.eye(len(group), dtype=bool)


def roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix the first row it is connected with."""
    root = np.full(len(linked), -1)
    for start in range(len(linked)):
        if root[start] < 0:
            root[start] = start
            front = np.array([start])
            while front.size:
                front = np.flatnonzero(linked[front].any(axis=0) & (root < 0))
                root[front] = start
    return root


def components(edges: DataFrame, name: str, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest id reachable from each id that has an edge: (node, component).

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. Both are one
    aggregation and one join, so a node with very many edges is only a skewed
    join key. Each round is written to the checkpoint folder.
    """
    edges = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    edges = keep(edges, name)
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
        up = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))).distinct()
        least = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(least, "u")
        edges = (down.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        edges = keep(edges, name)
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct())
