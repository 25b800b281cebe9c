"""Posting vectors that are learned from the postings' own text.

Each word has a fixed pattern of signs, taken from its hash. A posting is first
the sum of its words' patterns; a word's learned vector is then the mean of the
postings that it stands in, so words of the same topics come to lie together. A
posting's own vector is the sum of its words' learned vectors, rare words first.

Words are hashed into a table of fixed size, which is all that the driver holds
and tasks get. It is summed per fold: a run's table is the sum over its training
folds, so one pass over the text serves all runs, and no run learns from the rows
that it is judged by.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postsift.operators.folds import run_names

SIZE = 32  # as many as there are spare bits in a word's hash
BUCKETS = 1 << 15
SIGN_BITS = np.arange(32, 32 + SIZE)
PIECE_WORDS = 1 << 16  # words whose vectors are held at once


def word_hashes(tokens: Column) -> Column:
    return F.transform(tokens, lambda w: F.xxhash64(w))


def word_weights(words: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each posting's different words: index of the posting, hash, and 1 + log of the count."""
    owner = np.repeat(np.arange(len(words)), words.map(len))
    hashes = np.concatenate([*words, np.empty(0, np.int64)]).astype(np.int64)
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    first = np.flatnonzero(np.diff(owner, prepend=-1) | (np.diff(hashes, prepend=0) != 0))
    return owner[first], hashes[first], 1 + np.log(np.diff(np.append(first, len(owner))))


def pieces(postings: pd.DataFrame, words: int = PIECE_WORDS) -> Iterator[pd.DataFrame]:
    """All postings in order, some at a time: about `words` words, or one posting with more."""
    before = postings["words"].map(len).cumsum().shift(fill_value=0).to_numpy(np.int64)
    starts = np.flatnonzero(np.diff(before // words, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(postings)]):
        yield postings.iloc[start:end]


def summed(owner: np.ndarray, vectors: np.ndarray, n: int) -> np.ndarray:
    """The sum of the vectors of each owner, scaled to length 1; `owner` is in order."""
    out = np.zeros((n, vectors.shape[1]))
    if len(owner):
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        out[owner[first]] = np.add.reduceat(vectors, first)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12)


def fold_sums(postings: DataFrame) -> dict[int, np.ndarray]:
    """What each fold adds to the tables of all runs, from postings (fold, words as hashes).

    One row per bucket: the sum of the postings with its words, their weight and
    their number; the last row has all postings.
    """
    width = SIZE + 2

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for frame in (piece for whole in frames for piece in pieces(whole)):
            owner, hashes, weight = word_weights(frame["words"])
            signs = (hashes[:, None] >> SIGN_BITS & 1) * 2.0 - 1
            whole = summed(owner, signs * weight[:, None], len(frame))
            folds = frame["fold"].to_numpy()
            for fold in np.unique(folds):
                table = sums.setdefault(int(fold), np.zeros((BUCKETS + 1, width)))
                own = folds[owner] == fold
                rows = np.column_stack([whole[owner[own]] * weight[own, None], weight[own], np.ones(own.sum())])
                buckets = hashes[own] & BUCKETS - 1
                order = np.argsort(buckets, kind="stable")
                first = np.flatnonzero(np.diff(buckets[order], prepend=-1))
                if len(first):
                    table[buckets[order][first]] += np.add.reduceat(rows[order], first)
                table[-1] += [*whole[folds == fold].sum(axis=0), 0, (folds == fold).sum()]
        for fold, table in sums.items():
            used = np.flatnonzero(table[:, -1])
            yield pd.DataFrame({"fold": np.full(len(used), fold, np.int32), "bucket": used.astype(np.int32),
                                **{f"s{k}": table[used, k] for k in range(width)}})

    names = [f"s{k}" for k in range(width)]
    parts = postings.select("fold", "words").mapInPandas(
        count, "fold int, bucket int, " + ", ".join(f"{name} double" for name in names))
    total = parts.groupBy("fold", "bucket").agg(*[F.sum(name).alias(name) for name in names]).toArrow()
    fold, bucket = total["fold"].to_numpy(), total["bucket"].to_numpy()
    values = np.column_stack([total[name].to_numpy() for name in names])
    out = {}
    for own in np.unique(fold):
        out[int(own)] = np.zeros((BUCKETS + 1, width))
        out[int(own)][bucket[fold == own]] = values[fold == own]
    return out


def run_tables(sums: dict[int, np.ndarray], k: int) -> dict[str, np.ndarray]:
    """The learned word vectors of each run, by bucket; 0 for words that its training side lacks."""
    out = {}
    for run in run_names(k):
        # Sums of the other folds, not differences, so that words of the held-out fold leave no trace.
        own = sum((table for fold, table in sums.items() if str(fold) != run), np.zeros((BUCKETS + 1, SIZE + 2)))
        words, n = own[:-1], max(own[-1, -1], 1)
        vectors = words[:, :SIZE] - words[:, SIZE:SIZE + 1] * (own[-1, :SIZE] / n)
        length = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
        rarity = np.where(words[:, -1] > 0, np.log((n + 1) / (words[:, -1] + 1)), 0)
        out[run] = (vectors * (rarity / length)[:, None]).astype(np.float32)
    return out


def as_table(tables: dict[str, np.ndarray]) -> pa.Table:
    """run, bucket, vector: the word vectors as rows, without the buckets that no word is in."""
    used = {run: np.flatnonzero(table.any(axis=1)) for run, table in tables.items()}
    vectors = [row for run, table in tables.items() for row in table[used[run]].astype(float)]
    return pa.table({"run": pa.array([run for run, own in used.items() for _ in own], pa.string()),
                     "bucket": pa.array([int(b) for own in used.values() for b in own], pa.int32()),
                     "vector": pa.array(vectors, pa.list_(pa.float64()))})


def posting_vectors(postings: DataFrame, tables: dict[str, np.ndarray]) -> DataFrame:
    """One row per posting and run: all columns but `words` and `runs`, then run and vector.

    postings: any key columns, words (hashes) and runs, the list of runs that a
    vector is wanted for. A posting without known words gets zeros.
    """
    shared = postings.sparkSession.sparkContext.broadcast(tables)  # of fixed size
    keys = [field for field in postings.schema.fields if field.name not in ("words", "runs")]

    def embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            runs, posting = pc.list_flatten(batch["runs"]), pc.list_parent_indices(batch["runs"]).to_numpy()
            wanted = {run: np.isin(np.arange(len(batch)), posting[pc.equal(runs, run).to_numpy(zero_copy_only=False)]) for run in own}
            for piece in pieces(batch.select(["words"]).to_pandas()):
                start, end = piece.index[0], piece.index[-1] + 1
                owner, hashes, weight = word_weights(piece["words"])
                for run, table in own.items():
                    here = wanted[run][start:end]
                    if here.any():
                        known = here[owner]
                        vectors = summed(owner[known], table[hashes[known] & BUCKETS - 1] * weight[known, None], len(piece))[here]
                        kept = batch.select([key.name for key in keys]).slice(start, end - start).filter(pa.array(here))
                        ends = pa.array(np.arange(len(vectors) + 1) * SIZE, pa.int32())
                        yield pa.RecordBatch.from_arrays(
                            [*kept.columns, pa.array([run] * len(vectors), pa.string()), pa.ListArray.from_arrays(ends, vectors.ravel())],
                            [*kept.schema.names, "run", "vector"])

    schema = T.StructType([*keys, T.StructField("run", T.StringType()), T.StructField("vector", T.ArrayType(T.DoubleType()))])
    return postings.select(*[key.name for key in keys], "words", "runs").mapInArrow(embed, schema)
