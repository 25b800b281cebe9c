"""Passages that repeat within or between documents, found as runs of sentences and of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.words import PLAIN, STEP, BACK, SPACED, as_signed, blocks, mix, powers
from postsift.session import keep, table_path

ENDS = np.isin(np.arange(256), list(b".!?"))


# Any so many neighbouring words hold a place where passages may start and end.
SPAN = 21


def inner_places(words: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where passages may start and end besides at the words that begin sentences.

    Of each SPAN neighbouring words without a sentence's begin these are the ones
    with the smallest hash, so the same words have the same places in any text.
    """
    if len(words) < SPAN:
        return np.empty(0, np.int64)
    rank = mix(words) | np.uint64(1)
    rank[begins] = 0

    def spread(values, best, width):
        # Windows of 1, 2, 4, ... neighbours, then two that overlap.
        size = 1
        while 2 * size <= width:
            values, size = best(values[:-size], values[size:]), 2 * size
        return best(values[:len(values) - (width - size)], values[width - size:])
    least = spread(rank, np.minimum, SPAN)
    edge = np.zeros(SPAN - 1, np.uint64)
    return np.flatnonzero((spread(np.concatenate([edge, least, edge]), np.maximum, SPAN) == rank) & (rank > 0))


def reach(begins: np.ndarray, sentences: int, least: int, enough: int) -> np.ndarray:
    """For each sentence the end of the shortest passage that starts with it.

    begins: number of words before each sentence, and in total.
    """
    several = np.maximum(np.arange(len(begins) - 1) + sentences, np.searchsorted(begins, begins[:-1] + least))
    ends = np.append(begins, begins[-1] + enough)[np.minimum(several, len(begins))]
    return np.minimum(ends, begins[:-1] + enough)


def passages(begins: np.ndarray, inner: np.ndarray, sentences: int, least: int, enough: int) -> np.ndarray:
    """First and last-plus-one word of every shortest passage that starts or ends at some place, in order."""
    total = begins[-1]
    low = np.concatenate([begins[:-1], total - reach(total - begins[::-1], sentences, least, enough)[::-1], inner, inner - enough])
    high = np.concatenate([reach(begins, sentences, least, enough), begins[1:], inner + enough, inner])
    fits = (low >= 0) & (high <= total)
    runs = np.unique(low[fits] << 32 | high[fits])
    return np.stack([runs >> 32, runs & 0xFFFFFFFF], 1)


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   sentences: int = 3, words: int = 20, enough_words: int = 30) -> DataFrame:
    """Texts without any passage that stands elsewhere before.

    A sentence ends at a line break, at `.`, `!` or `?` before white space, or at
    a full stop of another script. A passage is a run of at least `sentences`
    sentences and `words` words, or of `enough_words` words, which may lie inside
    sentences; runs are equal if their words (letters and digits, A-Z in lower
    case; single characters in scripts without spaces) are. Of equal runs the
    first in the document with the smallest id stays, and all others go.

    Passages are compared where sentences begin, and inside long sentences at
    places that the words there decide. So every repeat of enough_words + SPAN
    words is found, though up to SPAN words may stay at an end that lies inside a
    sentence; shorter ones are found if such a place leaves them enough words.

    Returns one row per input row: the id, n_removed (passages of the text found
    to stand elsewhere before, merged where they touch), chars_removed, and the text that is left
    (null stays null). Rows without an id stay as they are. Rows that share an id
    count as one document, so they don't remove each other's passages. Other
    columns are ignored.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for block in blocks(frame["text"], PLAIN, scripts=True):
                raw = np.frombuffer(block.data + b" ", np.uint8)
                stops = np.flatnonzero((raw[:-1] == 10) | ENDS[raw[:-1]] & ~SPACED[raw[1:]]) + 1
                stops = np.union1d(np.union1d(stops, block.stops), block.offsets[:-1])
                size = 1 << max(20, len(block.hashes).bit_length())
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
                    block.hashes * powers(STEP, size)[:len(block.hashes)])])
                back = powers(BACK, size)
                # Where each word's part of the text begins: after the word before, or with its sentence.
                edges = np.concatenate([[0], block.ends])
                # Sentences without words belong to the next one.
                firsts, at = np.unique(np.searchsorted(block.starts, stops), return_index=True)
                edges[firsts] = stops[at]
                firsts = firsts[firsts < len(block.hashes)]
                inner = inner_places(block.hashes, firsts)
                for row, own in block.texts():
                    if own.start == own.stop:
                        continue
                    start, end = block.offsets[row - block.first:row - block.first + 2]
                    begins = firsts[np.searchsorted(firsts, own.start):np.searchsorted(firsts, own.stop)]
                    within = inner[np.searchsorted(inner, own.start):np.searchsorted(inner, own.stop)]
                    runs = passages(np.append(begins, own.stop) - own.start, within - own.start, sentences, words, enough_words)
                    if not len(runs):
                        continue
                    edge = edges[own.start:own.stop + 1] - start
                    edge[0], edge[-1] = 0, end - 1 - start
                    low, high = (runs + own.start).T
                    # The number of words counts too: equal hashes then mean equal runs.
                    found = mix((sums[high] - sums[low]) * back[low] + (high - low).astype(np.uint64))
                    # A run that overlaps the first of its kind is part of what stays.
                    _, new, kind = np.unique(found, return_index=True, return_inverse=True)
                    again = low >= high[new][kind]
                    rows.append((frame["id"].iloc[row], as_signed(np.where(again, np.uint64(0), found)),
                                 edge[runs[:, 0]].astype(np.int32), edge[runs[:, 1]].astype(np.int32)))
            yield pd.DataFrame(rows, columns=["id", "runs", "starts", "ends"])

    found = keep(texts.where("id is not null").mapInPandas(
        cut, "id long, runs array<long>, starts array<int>, ends array<int>"), "remove_repeats")
    runs = (found.select("id", F.explode(F.arrays_zip("runs", "starts", "ends")).alias("r"))
            .select("id", F.col("r.runs").alias("run"), F.col("r.starts").alias("start"), F.col("r.ends").alias("end")))
    # Run 0 marks a repeat within its own text.
    first = (runs.select("id", "run").where("run <> 0").groupBy("run").agg(F.min("id").alias("first"), F.max("id").alias("last"))
             .where("first < last").select("run", "first"))
    repeats = (runs.join(first, "run").where("id > first").select("id", "start", "end")
               .unionByName(runs.where("run = 0").select("id", "start", "end"))
               .groupBy("id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")))

    @F.pandas_udf("text string, n_removed long, chars_removed long")
    def without(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for whole, ranges in zip(text, spans):
            if whole is None or ranges is None:
                out.append((whole, 0, 0))
                continue
            data, kept, done, cuts = whole.encode(), [], 0, []
            for span in ranges:
                if cuts and span["start"] <= cuts[-1][1]:
                    cuts[-1][1] = max(cuts[-1][1], span["end"])
                else:
                    cuts.append([span["start"], span["end"]])
            for start, end in cuts:
                # Words that white space parted must not grow together.
                if 0 < start and end < len(data) and [data[k:k + 1].isspace() for k in (start - 1, end - 1, end)] == [False, True, False]:
                    end -= 1
                kept.append(data[done:start])
                done = end
            left = b"".join([*kept, data[done:]]).decode()
            out.append((left, len(cuts), len(whole) - len(left)))
        return pd.DataFrame(out, columns=["text", "n_removed", "chars_removed"])

    return (texts.join(repeats, "id", "left").withColumn("out", without("text", "spans"))
            .select(F.col("id").alias(id_col), "out.n_removed", "out.chars_removed", F.col("out.text").alias(text_col)))


def documents_without_repeats(spark: SparkSession, table_dir: str) -> DataFrame:
    """The `documents` without passages that other documents hold before them."""
    return remove_repeats(spark.read.parquet(table_path(table_dir, "documents")))
