"""Near-duplicate texts: banded MinHash candidates, odd sketches, and a check on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.groups import by_tile, components, in_tile, tiles, whole_groups
from postsift.llm.words import SPACED, as_signed, blocks, mix, shingle_set
from postsift.session import keep, table_path

BANDS, ROWS = 32, 5
SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))
FACTORS = (SEEDS >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
SHIFTS = SEEDS.astype(np.uint32)[:, None]

BINS = 1024  # samples of an odd sketch, and bits of its bitmap
TILE_ROWS = 1024


def band_hashes(shingles: np.ndarray) -> np.ndarray:
    """One hash for each band of ROWS MinHash values of a set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(SEEDS), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), 2048):
        np.minimum(least, ((values[start:start + 2048] ^ SHIFTS) * FACTORS).min(axis=1), out=least)
    bands = np.arange(BANDS, dtype=np.uint64)
    for row in least.reshape(ROWS, BANDS):
        bands = mix(bands + row)
    return bands


def odd_sketch(shingles: np.ndarray) -> np.ndarray:
    """A bitmap in which each bit tells whether an odd number of MinHash samples fell on it.

    The hashes, sorted, are cut into BINS ranges, and the least of each range is
    a sample. Samples that two sets share cancel out in the XOR of their bitmaps.
    """
    samples = shingles[np.flatnonzero(np.diff(shingles >> np.uint64(54), prepend=np.uint64(BINS)))]
    return np.packbits(np.bincount(mix(samples) % np.uint64(BINS), minlength=BINS) & 1).view(np.uint64)


def most_odd_bits(sizes: np.ndarray, percent: int) -> np.ndarray:
    """The most bits that the XOR of two sketches has if the sets are similar enough.

    sizes: the two sets' sizes added up. Allows for four standard deviations of
    the number of samples that differ and of the bits they fall on.
    """
    alike = percent / 100
    union = np.maximum(sizes / (1 + alike), 1)
    filled = BINS * -np.expm1(-union / BINS)
    differ = filled * (1 - alike)
    both = -np.expm1(-sizes / 2 / BINS)  # how often the other set has a sample in the same range
    spread = filled * alike * (1 - alike) * (1 - filled / union) * (1 + both) ** 2 + differ * both * (1 - both)
    changes = differ * (1 + both) + 4 * np.sqrt(np.maximum(spread, 0)) + 1
    odd = BINS / 2 * -np.expm1(-2 * changes / BINS)
    return np.minimum(changes, odd + 4 * np.sqrt(2 * changes ** 2 / BINS))


def similar_sets(sets: list[np.ndarray], wanted: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all sets which similar pairs connect.

    Every pair in `wanted` whose sketches are close is decided on the full sets,
    unless a chain of pairs found before connects it.
    """
    sketches, sizes = np.stack([odd_sketch(s) for s in sets]), np.array([len(s) for s in sets])
    group, links = np.arange(len(sets)), []
    for k in range(len(sets) - 1):
        both = sizes[k] + sizes[k + 1:]
        odd = np.bitwise_count(sketches[k] ^ sketches[k + 1:]).sum(axis=1, dtype=int)
        near = (odd <= most_odd_bits(both, percent)) & wanted[k, k + 1:]
        for other in np.flatnonzero(near & (group[k + 1:] != group[k])) + k + 1:
            if group[other] != group[k]:
                common = len(np.intersect1d(sets[k], sets[other], assume_unique=True))
                if 100 * common >= percent * (sizes[k] + sizes[other] - common):
                    links.append((k, other))
                    group[group == group[other]] = group[k]
    return links


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts linked by a Jaccard similarity of `percent` or more of their word shingles.

    A text is the set of its runs of `width` words between white space, A-Z in
    lower case (as 64-bit hashes); a shorter text is one run, and a text that is
    null or without words links with nothing. Texts with equal sets are one from
    the start. Sets that share a band of MinHash values are candidates; a pair at
    80 % misses all bands once in 300,000 cases, one at 85 % once in 100 million.

    The buckets of a band value are gathered around their most central set, which
    is nearly always the same for one group of copies, so a text is sent to few
    places. There the odd sketches of each pair must be close, and the full sets
    then decide. Groups of more than TILE_ROWS sets are compared in blocks.

    Returns one row per input row: the id, n_shingles, component_id (smallest id
    reachable by links, itself included) and kept (id = component_id). A row
    without an id links with nothing and is kept. Rows that share an id are
    judged by their own texts. Other columns are ignored.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for block in blocks(frame["text"], SPACED):
                for _, words in block.texts():
                    found = shingle_set(block.hashes[words], width)
                    out.append((len(found), found.sum().view(np.int64), mix(found).sum().view(np.int64),
                                as_signed(band_hashes(found))) if len(found) else (0, None, None, None))
            yield pd.DataFrame(out, columns=["n_shingles", "h1", "h2", "bands"]).astype(
                {"h1": "Int64", "h2": "Int64"}).assign(id=frame["id"].to_numpy())

    rows = keep(texts.mapInPandas(describe, "n_shingles long, h1 long, h2 long, bands array<long>, id long"),
                "near_duplicates")
    sets = keep(rows.where("id is not null and h1 is not null").groupBy("h1", "h2")
                .agg(F.min(F.struct("id", "bands")).alias("s"))
                .select("h1", "h2", F.col("s.id").alias("node"), "s.bands"), "near_duplicates")

    buckets = sets.select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    buckets = keep(buckets.join(shared, "bucket"), "near_duplicates")
    # An original lies in larger buckets than its copies, whose changes differ.
    central = buckets.groupBy("node").agg(F.sum("size").alias("weight"))
    hubs = (buckets.join(central, "node").groupBy("bucket")
            .agg(F.max(F.struct("weight", "node")).alias("hub")).select("bucket", F.col("hub.node").alias("hub")))
    around = keep(buckets.join(hubs, "bucket").select("hub", "node").distinct(), "near_duplicates")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(frames):
            found = [shingle_set(block.hashes[words], width)
                     for block in blocks(group["text"], SPACED) for _, words in block.texts()]
            links = similar_sets(found, in_tile(group), percent)
            if links:
                node = group["node"].to_numpy()
                yield pd.DataFrame(node[np.array(links)], columns=["a", "b"])

    placed = tiles(around, "hub", "node", TILE_ROWS).select("node", "tile", "block", "across")
    # Merged at every size, so that cost grows in step with the texts.
    links = (by_tile(placed.hint("merge").join(texts.where("text is not null").withColumnRenamed("id", "node"), "node"), "node")
             .mapInPandas(compare, "a long, b long"))
    reach = components(links, "near_duplicates")

    classes = sets.select("h1", "h2", "node").join(reach, "node", "left").select(
        "h1", "h2", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return rows.select("id", "n_shingles", "h1", "h2").join(classes, ["h1", "h2"], "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def document_near_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Near-duplicate groups of `documents` at 85 % of their three-word shingles."""
    return near_duplicates(spark.read.parquet(table_path(table_dir, "documents")), width=3, percent=85)
