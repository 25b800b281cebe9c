"""Documents that read like a target corpus, drawn by importance weights of hashed word runs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsift.llm.words import plain_words
from postsift.session import keep, table_path

WIDTH = 3  # the longest runs of words
BUCKETS = 10_000
SHARE = 0.05
LEAST_WORDS = 20
SEED = 42

PIECE_WORDS = 1 << 17  # runs are interned for so many words at a time, however long a text is
LONG = 256  # bytes; longer runs are rare, and are read one by one
RANK_PARTS = 250  # about equally full ranges of the highest scores, each of which is sorted by itself

# The primes of XXH64.
P1, P2, P3, P4, P5 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                                             0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def crc_tables() -> np.ndarray:
    """CRC-32 of a byte with 0 to 7 bytes of zeros behind it."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, one >> 1 ^ np.uint32(0xEDB88320), one >> 1)
    tables = [one]
    for _ in range(7):
        tables.append(tables[-1] >> 8 ^ one[tables[-1] & 255])
    return np.stack(tables)


CRC = crc_tables()


def rotated(h: np.ndarray, bits: int) -> np.ndarray:
    return h << np.uint64(bits) | h >> np.uint64(64 - bits)


def lane_round(state: np.ndarray, lane: np.ndarray) -> np.ndarray:
    return rotated(state + lane * P2, 31) * P1


class Stretches:
    """Stretches of equal size in one text: hashed, compared and summed up together."""

    def __init__(self, data: bytes, eights: np.ndarray, starts: np.ndarray, size: int):
        self.data, self.starts, self.size = data, starts, size
        whole, self.rest = divmod(size, 8)
        self.lanes = [eights[starts + 8 * k] for k in range(whole)] if size <= LONG else []
        if size <= LONG and self.rest:
            self.lanes.append(eights[starts + 8 * whole] & np.uint64((1 << 8 * self.rest) - 1))

    def bytes(self, chosen: np.ndarray) -> list[bytes]:
        return [self.data[a:a + self.size] for a in self.starts[chosen].tolist()]

    def hashes(self) -> np.ndarray:
        """The xxhash64 of each stretch."""
        if not self.lanes:
            return np.array([xxhash.xxh64_intdigest(b) for b in self.bytes(slice(None))], np.uint64)
        zero = np.zeros(len(self.starts), np.uint64)
        lanes, tail = self.lanes[:self.size // 8], self.lanes[-1]
        h = zero + P5
        if self.size >= 32:
            state = [zero + P1 + P2, zero + P2, zero, zero - P1]
            for k in range(len(lanes) // 4 * 4):
                state[k % 4] = lane_round(state[k % 4], lanes[k])
            h = sum(rotated(s, bits) for s, bits in zip(state, (1, 7, 12, 18)))
            for s in state:
                h = (h ^ lane_round(zero, s)) * P1 + P4
            lanes = lanes[len(lanes) // 4 * 4:]
        h = h + np.uint64(self.size)
        for lane in lanes:
            h = rotated(h ^ lane_round(zero, lane), 27) * P1 + P4
        rest = self.rest
        if rest >= 4:
            h = rotated(h ^ (tail & np.uint64(0xFFFFFFFF)) * P1, 23) * P2 + P3
            tail, rest = tail >> np.uint64(32), rest - 4
        for k in range(rest):
            h = rotated(h ^ (tail >> np.uint64(8 * k) & np.uint64(255)) * P5, 11) * P1
        h = (h ^ h >> np.uint64(33)) * P2
        h = (h ^ h >> np.uint64(29)) * P3
        return h ^ h >> np.uint64(32)

    def same(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether stretches have the same bytes."""
        if not self.lanes:
            return np.array([x == y for x, y in zip(self.bytes(a), self.bytes(b))], bool)
        out = self.lanes[0][a] == self.lanes[0][b]
        for lane in self.lanes[1:]:
            out &= lane[a] == lane[b]
        return out

    def checksums(self, chosen: np.ndarray) -> np.ndarray:
        """The CRC-32 of some stretches."""
        if not self.lanes:
            return np.array([crc32(b) for b in self.bytes(chosen)], np.uint32)
        crc = np.full(len(chosen), 0xFFFFFFFF, np.uint32)
        for lane in self.lanes[:self.size // 8]:
            parts = (lane[chosen] ^ crc).view(np.uint8).reshape(-1, 8)
            crc = CRC[7][parts[:, 0]]
            for k in range(1, 8):
                crc ^= CRC[7 - k][parts[:, k]]
        tail = self.lanes[-1][chosen].view(np.uint8).reshape(-1, 8)
        for k in range(self.rest):
            crc = crc >> np.uint32(8) ^ CRC[0][tail[:, k] ^ crc.astype(np.uint8)]
        return ~crc


class RunTable:
    """An open-addressed table that holds each different run of words of a text once.

    slots: for each given run the slot that it is in; buckets and counts: for each
    slot the bucket of its run and how often it was given (0: the slot is free).
    Runs of different sizes have parts of their own in the table.
    """

    def __init__(self, data: bytes, starts: np.ndarray, sizes: np.ndarray, n_buckets: int = BUCKETS):
        # The eight bytes from each place on, as one number.
        eights = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
        # Numbers of 16 bits are sorted much faster.
        order = np.argsort(sizes.astype(np.uint16) if sizes.max() < 1 << 16 else sizes, kind="stable")
        edges = np.flatnonzero(np.diff(sizes[order], prepend=-1, append=-1))
        self.slots = np.empty(len(starts), np.int64)
        buckets, counts, room = [], [], 0
        for own in (order[a:b] for a, b in zip(edges[:-1], edges[1:])):
            stretches = Stretches(data, eights, starts[own], int(sizes[own[0]]))
            slots, holders = self._intern(stretches)
            self.slots[own] = slots + room
            used = np.flatnonzero(holders >= 0)
            buckets.append(np.zeros(len(holders), np.int64))
            buckets[-1][used] = stretches.checksums(holders[used]) % n_buckets
            counts.append(np.bincount(slots, minlength=len(holders)))
            room += len(holders)
        self.buckets, self.counts = np.concatenate(buckets), np.concatenate(counts)

    @staticmethod
    def _intern(stretches: Stretches) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each stretch, and for each slot the stretch that came to hold it, or -1."""
        keys = stretches.hashes()
        last = (1 << (2 * len(keys)).bit_length()) - 1
        holders = np.full(last + 1, -1, np.int32)
        slots = (keys & np.uint64(last)).astype(np.int64)
        waiting = np.arange(len(keys), dtype=np.int32)
        while len(waiting):
            tried = slots[waiting]
            free = holders[tried] < 0
            holders[tried[free]] = waiting[free]  # of several for one slot, the last has it
            held = holders[tried]
            found = keys[held] == keys[waiting]
            found[found] = stretches.same(held[found], waiting[found])
            waiting = waiting[~found]
            slots[waiting] = slots[waiting] + 1 & last
        return slots, holders


def word_runs(texts: Iterable[str | None], width: int = WIDTH,
              n_buckets: int = BUCKETS) -> Iterator[tuple[RunTable, np.ndarray, int]]:
    """All runs of 1 to `width` words, some at a time.

    Yields their table, the index of each run's text, and how many single words
    there are; these come first.
    """
    held, owners, n_words = [], [], 0
    for k, text in enumerate(texts):
        if words := plain_words(text):
            held.append(words)
            owners.append((k, words.count(b" ") + 1))
            n_words += owners[-1][1]
        if n_words >= PIECE_WORDS:
            yield from _tables(b" ".join(held), owners, width, n_buckets)
            held, owners, n_words = [], [], 0
    if held:
        yield from _tables(b" ".join(held), owners, width, n_buckets)


def _tables(data: bytes, owners: list[tuple[int, int]], width: int,
            n_buckets: int) -> Iterator[tuple[RunTable, np.ndarray, int]]:
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    starts, ends = np.append(0, spaces + 1), np.append(spaces, len(data))
    owner, n_words = np.array(owners).T
    text_ends, owner = np.repeat(np.cumsum(n_words), n_words), np.repeat(owner, n_words)
    for begin in range(0, len(starts), PIECE_WORDS):
        own = np.arange(begin, min(begin + PIECE_WORDS, len(starts)))
        firsts = [own[own + k < text_ends[own]] for k in range(width)]
        lasts = np.concatenate([first + k for k, first in enumerate(firsts)])
        first = np.concatenate(firsts)
        low, high = starts[begin], ends[lasts.max()]
        yield RunTable(data[low:high], starts[first] - low, ends[lasts] - starts[first], n_buckets), owner[first], len(own)


def bucket_counts(texts: DataFrame, text_col: str = "text", width: int = WIDTH, n_buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all texts fall in each bucket, repeats counted."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(n_buckets)
        for frame in frames:
            for table, _, _ in word_runs(frame["text"], width, n_buckets):
                total += np.bincount(table.buckets, table.counts, n_buckets)
        filled = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": filled, "n": total[filled].astype(np.int64)})

    rows = texts.select(F.col(text_col).alias("text")).mapInPandas(count, "bucket long, n long")
    out = np.zeros(n_buckets, np.int64)
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most n_buckets short rows
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the source, rounded down."""
    ratio = ((target + 1.0) * (source.sum() + float(len(source)))) / ((source + 1.0) * (target.sum() + float(len(target))))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh_documents(documents: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
                    width: int = WIDTH) -> DataFrame:
    """One row per input row: the id, n_words, n_features (its word runs) and weight, the sum of their gains."""
    shared = documents.sparkSession.sparkContext.broadcast(gains)  # one number per bucket

    def weigh(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared.value
        for frame in frames:
            weight, n_features, n_words = (np.zeros(len(frame)) for _ in range(3))
            for table, owner, singles in word_runs(frame["text"], width, len(own)):
                weight += np.bincount(owner, own[table.buckets][table.slots], len(frame))
                n_features += np.bincount(owner, minlength=len(frame))
                n_words += np.bincount(owner[:singles], minlength=len(frame))
            yield pd.DataFrame({"id": frame["id"], "n_words": n_words.astype(np.int64),
                                "n_features": n_features.astype(np.int64), "weight": weight.astype(np.int64)})

    key = documents.schema[id_col].dataType.simpleString()
    return (documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(weigh, f"id {key}, n_words long, n_features long, weight long").withColumnRenamed("id", id_col))


def chance(id_col: str = "doc_id", seed: int = SEED) -> Column:
    """A Gumbel number for each id, in thousandths: the highest sums with it are a draw by weight without repeats."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296.0)))


def draw(scored: DataFrame, share: float = SHARE, least_words: int = LEAST_WORDS, id_col: str = "doc_id") -> DataFrame:
    """Add `rank`: 1, 2, 3 ... for the given share of the rows with enough words, by score and then id; else null.

    The highest scores are cut in ranges, each of which is sorted by itself. The
    limits of the ranges are estimates, their sizes are counted; the driver gets
    nothing else.
    """
    able = scored.where(F.col("n_words") >= least_words)
    cuts = [1 - 1.5 * share * k / RANK_PARTS for k in range(1, RANK_PARTS)]
    limits = able.agg(F.percentile_approx("score", cuts, int(20 * RANK_PARTS / share))).first()[0]
    if not limits:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    limits = sorted(set(limits), reverse=True)
    part = F.when(F.col("score") < limits[-1], len(limits)).otherwise(
        F.size(F.filter(F.lit(limits), lambda limit: limit > F.col("score"))))
    sizes = {r["part"]: r["n"] for r in able.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect()}
    before = np.cumsum([0] + [sizes.get(k, 0) for k in range(len(limits) + 1)]).tolist()
    wanted = before[-1] * round(share * 10_000) // 10_000
    at_top = (F.col("n_words") >= least_words) & (part < int(np.searchsorted(before, wanted)))
    order = Window.partitionBy("_part").orderBy(F.col("score").desc(), F.col(id_col).asc_nulls_last(), "n_features")
    place = F.row_number().over(order) + F.element_at(F.lit(before), F.col("_part") + 1)
    rank = F.when(F.col("_place") <= wanted, F.col("_place")).cast("long")
    top = scored.where(at_top).withColumn("_part", part).withColumn("_place", place).withColumn("rank", rank)
    return top.drop("_part", "_place").unionByName(scored.where(~at_top).withColumn("rank", F.lit(None).cast("long")))


def resample(documents: DataFrame, target: DataFrame, share: float = SHARE, id_col: str = "doc_id", text_col: str = "text",
             seed: int = SEED) -> DataFrame:
    """Weigh all documents by how much their wording is that of `target`, and draw a share of them by weight.

    Words are runs of letters and digits, only A-Z lower-cased. Returns one row per
    input row: the id, n_words, n_features, weight, score (weight and chance) and
    rank (null: not drawn). A null or empty text has no words and weight 0. Rows
    without an id all get the same chance, repeated rows the same score. Other
    columns are not read; `target` needs `text_col` only.
    """
    gains = bucket_gains(bucket_counts(documents, text_col), bucket_counts(target, text_col))
    scored = weigh_documents(documents, gains, id_col, text_col).withColumn("score", F.col("weight") + chance(id_col, seed))
    # Read for the ranges, their sizes and the draw.
    return draw(keep(scored, "importance"), share, id_col=id_col)


def documents_like_benchmark(spark: SparkSession, table_dir: str) -> DataFrame:
    """Draw 5 % of `documents`, those that read like the `benchmark` texts by preference."""
    drawn = resample(spark.read.parquet(table_path(table_dir, "documents")),
                     spark.read.parquet(table_path(table_dir, "benchmark")))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
