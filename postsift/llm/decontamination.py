"""Documents that hold passages of a benchmark, found with spaced seeds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.words import PLAIN, as_signed, blocks, run_hashes
from postsift.session import keep, table_path

LENGTH, SUBSTITUTIONS = 13, 2
# Positions that each seed compares. Whichever two words of 13 are substituted,
# at least one of the seeds lies on unchanged words only.
SEEDS = ((0, 1, 2, 4, 5, 6, 7), (0, 1, 3, 6, 8, 9, 10), (0, 1, 3, 4, 5, 8, 9))
FILTER_BITS = 1 << 27
# A short item that more documents than this share have, and more than this many, is common wording.
COMMON_SHARE, COMMON_DOCUMENTS = 1000, 10


def seed_hashes(words: np.ndarray) -> list[np.ndarray]:
    """For each seed its hash at every word at which it fits."""
    return [run_hashes(words, used[-1] + 1, used) + np.uint64(k) for k, used in enumerate(SEEDS)]


def whole_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of `length` words at every word, for items of fewer than LENGTH words."""
    return run_hashes(words, length) + np.uint64(len(SEEDS) + length)


def overlaps(document: np.ndarray, item: np.ndarray, shift: int) -> bool:
    """Whether LENGTH neighbouring words agree but for SUBSTITUTIONS, item[i + shift] standing on document[i].

    Of a shorter item all words must agree.
    """
    if len(item) < LENGTH:
        return shift <= 0 and np.array_equal(document[-shift:len(item) - shift], item)
    start, end = max(0, -shift), min(len(document), len(item) - shift)
    if end - start < LENGTH:
        return False
    same = np.concatenate([[0], np.cumsum(document[start:end] == item[start + shift:end + shift])])
    return bool((same[LENGTH:] - same[:-LENGTH] >= LENGTH - SUBSTITUTIONS).any())


def find_contaminated(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that share 13 neighbouring words with a benchmark item, up to two of them substituted.

    Items of fewer than 13 words are found where all their words stand in a row.
    Such an item may be common wording ("yes"): it marks every document that has
    it, but if these are more than ten and more than one in a thousand, it isn't
    telling.

    Words are runs of letters and digits, A-Z in lower case, and single characters
    in scripts that put no spaces between words. Both sides are
    hashed with seeds that skip some positions. A bitmap of the items' seeds, of
    fixed size however large the benchmark is, goes to every task and keeps most
    document seeds from being shuffled; the rest are joined, and each match is
    checked word by word.

    Returns one row per input row: the id, contaminated, n_items, item_ids
    (sorted ids of the items found; an item without an id counts, but is not
    listed) and telling (whether any of the items is more than common wording). A document without an id is never marked, and rows that share an id
    are marked together. Null and empty texts match nothing. Other columns are
    ignored.
    """
    spark = documents.sparkSession

    def cut_items(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for block in blocks(frame["text"], PLAIN, scripts=True):
                for row, words in block.texts():
                    if words.stop > words.start:
                        own = block.hashes[words]
                        seeds = seed_hashes(own) if len(own) >= LENGTH else [whole_hashes(own, len(own))]
                        rows.append((frame["item_id"].iloc[row], frame["item"].iloc[row], own.tobytes(),
                                     as_signed(np.concatenate(seeds)),
                                     np.concatenate([np.arange(len(s), dtype=np.int32) for s in seeds])))
            yield pd.DataFrame(rows, columns=["item_id", "item", "item_words", "seeds", "places"]).astype(
                {"item_id": "Int64"})

    items = keep(benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text"))
                 .withColumn("item", F.xxhash64("item_id", "text"))
                 .mapInPandas(cut_items, "item_id long, item long, item_words binary, seeds array<long>, places array<int>"),
                 "find_contaminated")

    def explode_seeds(table: DataFrame, *columns: str) -> DataFrame:
        return (table.select(*columns, F.explode(F.arrays_zip("seeds", "places")).alias("s"))
                .select(*columns, F.col("s.seeds").alias("seed"), F.col("s.places").alias("place")))

    item_seeds = explode_seeds(items, "item")
    bit = F.pmod("seed", F.lit(FILTER_BITS))
    bytes_set = (item_seeds.select((F.shiftright(bit, 3)).cast("int").alias("at"),
                                   F.expr(f"shiftleft(1, cast(pmod(seed, {FILTER_BITS}) & 7 as int))").alias("bit"))
                 .groupBy("at").agg(F.bit_or("bit").cast("short").alias("bits")).toPandas())
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    bitmap[bytes_set["at"].to_numpy(int)] = bytes_set["bits"].to_numpy(int)
    shared = spark.sparkContext.broadcast(bitmap)
    n_words = (F.length("item_words") / 8).cast("int")
    short_lengths = [r.n for r in items.select(n_words.alias("n")).where(F.col("n") < LENGTH).distinct().collect()]

    def cut_documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for frame in frames:
            rows = []
            for block in blocks(frame["text"], PLAIN, scripts=True):
                seeds = seed_hashes(block.hashes) + [whole_hashes(block.hashes, n) for n in short_lengths]
                hits = []
                for k, found in enumerate(seeds):
                    at = (found & np.uint64(FILTER_BITS - 1)).astype(np.int64)
                    hits.append(np.flatnonzero(known[at >> 3] >> (at & 7).astype(np.uint8) & 1))
                place = np.concatenate(hits)
                seed = np.concatenate([s[h] for s, h in zip(seeds, hits)])
                order = np.argsort(place, kind="stable")
                place, seed = place[order], seed[order]
                text = np.searchsorted(block.bounds, place, "right") - 1
                # Hits of one text less than LENGTH words apart go together.
                cuts = np.flatnonzero((np.diff(place) >= LENGTH) | (np.diff(text) > 0)) + 1
                for group in np.split(np.arange(len(place)), cuts):
                    if len(group):
                        first, last = block.bounds[text[group[0]]], block.bounds[text[group[0]] + 1]
                        start = max(first, place[group[0]] - LENGTH)
                        row = block.first + text[group[0]]
                        rows.append((frame["id"].iloc[row], start - first,
                                     block.hashes[start:min(last, place[group[-1]] + 2 * LENGTH)].tobytes(),
                                     as_signed(seed[group]), (place[group] - start).astype(np.int32)))
            yield pd.DataFrame(rows, columns=["id", "start", "words", "seeds", "places"])

    near = keep(documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
                .where("id is not null")
                .mapInPandas(cut_documents, "id long, start long, words binary, seeds array<long>, places array<int>"),
                "find_contaminated")

    @F.pandas_udf("boolean")
    def confirmed(words: pd.Series, item_words: pd.Series, shift: pd.Series) -> pd.Series:
        return pd.Series([overlaps(np.frombuffer(d, np.uint64), np.frombuffer(i, np.uint64), s)
                          for d, i, s in zip(words, item_words, shift)], dtype=bool)

    pairs = (explode_seeds(near, "id", "start")
             .join(item_seeds.select("item", "seed", F.col("place").alias("item_place")), "seed")
             .select("id", "start", "item", (F.col("item_place") - F.col("place")).alias("shift")).distinct())
    hits = keep(pairs.join(near.select("id", "start", "words"), ["id", "start"])
                .join(items.select("item", "item_id", "item_words"), "item")
                .where(confirmed("words", "item_words", "shift"))
                .select("id", "item", "item_id", (n_words < LENGTH).alias("short")).distinct(), "find_contaminated")
    # Few items are common, so that documents needn't be sorted by item.
    most = max(COMMON_DOCUMENTS, documents.count() // COMMON_SHARE)
    common = (hits.where("short").groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most)
              .select("item", F.lit(True).alias("common")))
    found = (hits.join(common, "item", "left")
             .groupBy("id").agg(F.count_distinct("item").alias("n_items"), F.bool_or(F.col("common").isNull()).alias("telling"),
                                F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    return (documents.select(F.col(id_col).alias("id")).join(found, "id", "left")
            .select(F.col("id").alias(id_col), F.col("n_items").isNotNull().alias("contaminated"),
                    F.coalesce("n_items", F.lit(0)).alias("n_items"),
                    F.coalesce("item_ids", F.array().cast("array<bigint>")).alias("item_ids"),
                    F.coalesce("telling", F.lit(False)).alias("telling")))


def contaminated_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which `documents` hold passages of `benchmark`."""
    return find_contaminated(spark.read.parquet(table_path(table_dir, "documents")),
                             spark.read.parquet(table_path(table_dir, "benchmark")))
