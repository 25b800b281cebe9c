"""Quality of texts, judged by how well dictionaries of good and of bad texts compress them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.toxicity import best_cut
from postsift.session import table_path

CUT = 0.3  # a score from here on means good
TRAINING_ROWS = 8192
EXCERPT = 1 << 14  # characters that one text adds to the training sample at most
DICTIONARY = 1 << 15  # bytes
PIECE = 1024  # bytes that are compressed together, so that the dictionary counts in all of a long text
SHORT = 100  # bytes; the size at which a text's shortness counts half


class Judge(NamedTuple):
    """Two dictionaries (bad, good), and the factors that turn compressed sizes into a logit."""

    dictionaries: tuple[bytes, bytes]
    factors: np.ndarray


def pieces(text: bytes) -> Iterator[bytes]:
    for start in range(0, len(text), PIECE):
        yield text[start:start + PIECE]


def build_dictionary(texts: Iterable[str]) -> bytes:
    """What the texts have in common; of few or tiny texts, simply their beginning."""
    samples = [piece for text in texts for piece in pieces(text.encode())]
    try:
        return zstandard.train_dictionary(DICTIONARY, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY]


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=3)
    return zstandard.ZstdCompressor(level=3, dict_data=data, write_content_size=False, write_dict_id=False)


def measures(texts: Iterable[str | None], dictionaries: tuple[bytes, bytes]) -> np.ndarray:
    """For each whole text, how much smaller the good dictionary makes it than the bad one.

    The difference is taken per byte of text and per byte of output (text that repeats
    itself is small with either), next to the text's shortness and a 1.
    """
    bad, good = map(compressor, dictionaries)
    sizes = []
    for text in texts:
        data = (text or "").encode()
        sizes.append((len(data), sum(len(bad.compress(p)) for p in pieces(data)),
                      sum(len(good.compress(p)) for p in pieces(data))))
    n, with_bad, with_good = np.array(sizes, float).reshape(-1, 3).T
    gain = with_bad - with_good
    return np.stack([10 * gain / np.maximum(n, 1), 10 * gain / (with_bad + with_good + 20), 10 / (1 + n / SHORT),
                     np.ones(len(n))], axis=1)


def logistic_factors(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Newton's method on the logistic loss, with a slight pull to 0."""
    factors = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ factors, -30, 30)))
        slope = x.T @ (weight * (p - y)) + 1e-3 * factors
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(factors))
        factors -= np.linalg.solve(bend, slope)
    return factors


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Judge | None:
    """Learn from at most about `rows` labelled texts, as many good as bad ones if there are enough.

    documents: doc_id, text; labels: doc_id and quality (1 or 0; other rows are
    ignored). The sample is drawn from all labels by a hash of the id; of a text
    longer than 16,384 characters it has a stretch of that length. Two thirds of it
    make the dictionaries, the rest calibrates the score, so that 0.3 is the border
    which best tells bad texts. Returns None unless both labels occur.
    """
    labels = labels.where("quality in (0, 1) and doc_id is not null").select(
        "doc_id", F.col("quality").cast("int").alias("quality"), F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)).alias("draw"))
    counts = {r["quality"]: r["n"] for r in labels.groupBy("quality").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        return None
    taken = {label: min(1.0, rows / 2 / n) for label, n in counts.items()}
    limit = F.when(F.col("quality") == 1, taken[1]).otherwise(taken[0]) * (1 << 20)
    chosen = F.broadcast(labels.where(F.col("draw") < limit))  # about `rows` short rows
    start = F.pmod(F.col("draw") * 7919, F.greatest(F.length("text") - EXCERPT, F.lit(0)) + 1) + 1
    sample = (documents.select("doc_id", "text").join(chosen, "doc_id")
              .select("doc_id", "draw", "quality", F.substring("text", start, F.lit(EXCERPT)).alias("text")).toPandas()
              .sort_values(["draw", "doc_id", "quality"], kind="stable", ignore_index=True))
    sample["text"] = sample["text"].fillna("")
    good, test = sample["quality"].to_numpy(), np.arange(len(sample)) % 3 == 2
    if len(set(good)) < 2:
        return None
    if len(set(good[~test])) < 2 or len(set(good[test])) < 2:
        test[:] = False
    dictionaries = tuple(build_dictionary(sample["text"][~test & (good == label)]) for label in (0, 1))
    checked = test if test.any() else ~test
    x, good = measures(sample["text"][checked], dictionaries), good[checked]
    factors = logistic_factors(x, good, np.where(good == 1, 0.5 / good.mean(), 0.5 / (1 - good.mean())))
    border = -best_cut(-(x @ factors), 1 - good, np.where(good == 1, 1 / taken[1], 1 / taken[0]))
    factors[-1] += np.log(CUT / (1 - CUT)) - border
    return Judge(dictionaries, factors)


def score_quality(documents: DataFrame, judge: Judge | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text from 0 (bad) to 1 (good); `predicted` is 1 from 0.3 on.

    Returns one row per input row: the id, score and predicted. Only the text
    counts. A null text is scored as an empty one, repeated rows alike. Without a
    judge every score is 0.5.
    """
    shared = documents.sparkSession.sparkContext.broadcast(judge)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared.value
        for frame in frames:
            logits = measures(frame["text"], own.dictionaries) @ own.factors if own else np.zeros(len(frame))
            scores = 1 / (1 + np.exp(-np.clip(logits, -500, 500)))
            yield pd.DataFrame({"id": frame["id"], "score": scores, "predicted": (scores >= CUT).astype(np.int32)})

    key = documents.schema[id_col].dataType.simpleString()
    return (documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(score, f"id {key}, score double, predicted int").withColumnRenamed("id", id_col))


def held_out() -> Column:
    """Whether a document belongs to the fifth of all ids that no judge learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality of all `documents`, learned from the labelled ones that are not held out."""
    documents = spark.read.parquet(table_path(table_dir, "documents"))
    labels = spark.read.parquet(table_path(table_dir, "labels"))
    scored = score_quality(documents, train(documents, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
