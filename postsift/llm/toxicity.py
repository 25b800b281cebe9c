"""Toxic texts, found with a small convolutional network that is trained on labelled rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.words import PLAIN, Block, blocks
from postsift.session import keep, table_path

CUT = 0.7  # a score from here on means toxic
BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 16, 16, 16, (1, 2, 3)
PREFIXES = (None, 7, 5)  # bytes; word families share the vectors of their beginnings
GAP = max(WIDTHS)
# All parameters lie in one table, as wide as a word's vector: words, then filters, their weights, and a constant.
FILTER_ROWS = BUCKETS + SIZE * np.cumsum([0, *WIDTHS])
ROWS = int(FILTER_ROWS[-1]) + len(WIDTHS) + 1
PART_ROWS, PARTS = 1 << 14, 64  # texts learned from one after the other; more of them only beyond so many parts
SHARED_LABELS = 1 << 22
STEPS = [f"s{k}" for k in range(SIZE)] + [f"q{k}" for k in range(SIZE)]
LOGIT_STEPS = 100  # thresholds are exact to a hundredth of a logit


def embedding_rows(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of the embedding table for each word, with a gap of empty rows after each text.

    Row 0 is empty. Returns the rows and where each text starts and ends.
    """
    texts = np.diff(block.bounds)
    ends = np.cumsum(texts + GAP) - GAP
    starts = ends - texts
    rows = np.zeros((texts.sum() + GAP * len(texts), len(PREFIXES)), np.int32)
    place = np.arange(len(block.starts)) + GAP * np.repeat(np.arange(len(texts)), texts)
    for k, length in enumerate(PREFIXES):
        rows[place, k] = 1 + (block.prefix_hashes(length) + np.uint64(k)) % np.uint64(BUCKETS - 1)
    return rows, starts, ends


class TextNetwork:
    """Hashed word vectors, filters over 1 to 3 neighbouring words, the largest answer of each, one output."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.table = np.zeros((ROWS, SIZE), np.float32)
        self.table[1:BUCKETS] = rng.normal(0, 0.1, (BUCKETS - 1, SIZE))
        for w, kernel in zip(WIDTHS, self.filters):
            kernel[:] = rng.normal(0, (2 / SIZE / w) ** 0.5, kernel.shape)
        self.output[:] = rng.normal(0, 0.3, FILTERS * len(WIDTHS))
        self.offset = 0.0

    @property
    def filters(self) -> list[np.ndarray]:
        return [self.table[a:b].reshape(w, SIZE, FILTERS) for w, a, b in zip(WIDTHS, FILTER_ROWS, FILTER_ROWS[1:])]

    @property
    def output(self) -> np.ndarray:
        return self.table[FILTER_ROWS[-1]:-1].reshape(-1)

    def words(self, rows: np.ndarray) -> np.ndarray:
        """The vector of each word: the sum of its rows of the table."""
        return sum(self.table[own] for own in rows.T)

    def answers(self, words: np.ndarray) -> np.ndarray:
        """What each filter says at each place."""
        out = []
        for kernel in self.filters:
            own = words @ kernel[0]
            for k in range(1, len(kernel)):
                own[:-k] += words[k:] @ kernel[k]
            out.append(own)
        return np.concatenate(out, axis=1)

    def logits(self, block: Block) -> np.ndarray:
        rows, starts, ends = embedding_rows(block)
        answers = self.answers(self.words(rows))
        # The first row of the gap counts, so that an empty text has an answer too.
        spans = np.stack([starts, ends + 1], axis=1).ravel()
        best = np.maximum.reduceat(answers, spans)[::2]
        return np.maximum(best, 0) @ self.output + self.table[-1, 0] - self.offset

    def slopes(self, block: Block, toxic: np.ndarray, weight: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the table that decide about the texts, and the mean derivative of the logistic loss by each.

        Words are left out at random, so that no single one decides.
        """
        rows, starts, ends = embedding_rows(block)
        rows *= rng.random((len(rows), 1)) > 0.3
        words = self.words(rows)
        answers = self.answers(words)
        at = np.stack([start + answers[start:end + 1].argmax(axis=0) for start, end in zip(starts, ends)])
        best = np.maximum(answers[at, np.arange(answers.shape[1])], 0)
        error = (1 / (1 + np.exp(-best @ self.output - self.table[-1, 0])) - toxic) * weight / len(toxic)
        push = (error[:, None] * self.output * (best > 0)).astype(np.float32)
        touched, pushes, shared = [], [], []
        for f, kernel in enumerate(self.filters):
            own = slice(f * FILTERS, (f + 1) * FILTERS)
            for j, weights in enumerate(kernel):
                place = at[:, own] + j
                shared.append(np.einsum("tfs,tf->sf", words[place], push[:, own]))
                touched.append(rows[place].reshape(-1))
                pushes.append((weights.T * push[:, own, None]).reshape(-1, SIZE))
        shared += [(error @ best).reshape(-1, SIZE), np.eye(1, SIZE) * error.sum()]
        touched = np.concatenate(touched)
        order = np.argsort(touched, kind="stable")
        first = np.flatnonzero(np.diff(touched[order], prepend=-1))
        changed, change = touched[order][first], np.add.reduceat(np.concatenate(pushes)[order // len(PREFIXES)], first)
        change[changed == 0] = 0
        return np.append(changed, np.arange(BUCKETS, ROWS)), np.concatenate([change, *shared])

    def learn(self, texts: Sequence[str | None], toxic: np.ndarray, weight: np.ndarray, past: np.ndarray, steps: np.ndarray,
              rng: np.random.Generator, batch: int = 32, rate: float = 0.02) -> None:
        """Go through the texts once (Adagrad). `past` sums the squares of all slopes, `steps` counts changes by row."""
        for chosen in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // batch)):
            for block in blocks([texts[k] for k in chosen], PLAIN):
                own = chosen[block.first:block.first + len(block.bounds) - 1]
                rows, change = self.slopes(block, toxic[own], weight[own], rng)
                past[rows] += change ** 2
                self.table[rows] -= rate * change / np.sqrt(past[rows])
                steps[rows] += 1


def fit(rows: DataFrame, weight: dict[int, float], passes: int) -> TextNetwork:
    """A network trained on all rows: part, toxic, text; the rows of a part follow each other.

    In each pass, every part is learned from by itself, starting from the same
    parameters. The results are averaged, each row of the table by how often a part
    has changed it, so that a word which few parts have isn't forgotten. The same
    parts give the same network.
    """
    network, past = TextNetwork(), np.full((ROWS, SIZE), 1e-3, np.float32)
    for no in range(passes):
        shared = rows.sparkSession.sparkContext.broadcast((network.table, past))  # of fixed size

        def result(own: TextNetwork, squares: np.ndarray, steps: np.ndarray) -> pd.DataFrame:
            used = np.flatnonzero(steps)
            values = np.concatenate([own.table[used], squares[used]], axis=1).astype(float) * steps[used, None]
            return pd.DataFrame({"row": used.astype(np.int32), "n": steps[used], **dict(zip(STEPS, values.T))})

        def learn(frames: Iterator[pd.DataFrame], no=no, shared=shared) -> Iterator[pd.DataFrame]:
            part, state = None, None
            for frame in frames:
                for key, texts in frame.groupby("part"):
                    if key != part:
                        if state:
                            yield result(*state)
                        own = TextNetwork()
                        own.table = shared.value[0].copy()
                        part, state, rng = key, (own, shared.value[1].copy(), np.zeros(ROWS)), np.random.default_rng([no, key])
                    toxic = texts["toxic"].to_numpy()
                    state[0].learn(texts["text"].tolist(), toxic, np.where(toxic == 1, weight[1], weight[0]), *state[1:], rng)
            if state:
                yield result(*state)

        changes = rows.select("part", "toxic", "text").mapInPandas(learn, "row int, n double, " + ", ".join(f"{s} double" for s in STEPS))
        # As narrow as the network itself: the driver holds each pass's results beside what it shares.
        means = changes.groupBy("row").agg(*[(F.sum(s) / F.sum("n")).cast("float").alias(s) for s in STEPS]).toArrow()
        changed = means["row"].to_numpy()
        for k, s in enumerate(STEPS):
            (network.table if k < SIZE else past)[changed, k % SIZE] = means[s].to_numpy()
        shared.destroy()  # unpersist() would leave the driver's copy
    return network


def count_logits(rows: DataFrame, network: TextNetwork) -> pd.DataFrame:
    """lang, toxic, step, n: how many rows (lang, toxic, text) have each logit, in steps of a hundredth."""
    shared = rows.sparkSession.sparkContext.broadcast(network)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            logits = np.concatenate([shared.value.logits(b) for b in blocks(frame["text"], PLAIN)])
            yield frame[["lang", "toxic"]].assign(step=np.rint(np.clip(logits, -50, 50) * LOGIT_STEPS).astype(np.int32))

    steps = rows.select("lang", "toxic", "text").mapInPandas(count, f"lang {rows.schema['lang'].dataType.simpleString()}, toxic int, step int")
    found = steps.groupBy("lang", "toxic", "step").agg(F.count(F.lit(1)).alias("n")).orderBy("lang", "step", "toxic").toPandas()
    shared.destroy()
    return found


def best_cut(logits: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> float:
    """The border with the highest F1, midway between the neighbouring logits."""
    order = np.argsort(-logits)
    logits, hit = logits[order], (toxic * weight)[order]
    f1 = 2 * np.cumsum(hit) / (np.cumsum(weight[order]) + hit.sum())
    f1[:-1][logits[:-1] == logits[1:]] = 0
    best = int(f1.argmax())
    return float((logits[best] + logits[min(best + 1, len(logits) - 1)]) / 2)


def train(documents: DataFrame, labels: DataFrame) -> tuple[TextNetwork, dict[str, float]] | None:
    """Fit a network on all labelled texts; both labels count alike, however many texts they have.

    documents: doc_id, text and lang; labels: doc_id and toxic (1 or 0; other rows
    are ignored). A fifth of the texts, chosen by a hash of the id, sets the score
    that means toxic: CUT for all texts together, and a threshold of its own for each
    language with enough of them. Returns None unless both labels occur.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    n = labels.count()
    parts = max(1, round(min(n / PART_ROWS, PARTS)), round(n / PART_ROWS / 4))
    # Short rows; as long as they fit in memory, the texts needn't be sorted to find theirs.
    labels = F.broadcast(labels) if n <= SHARED_LABELS else labels
    draw = F.xxhash64("doc_id")
    rows = documents.select("doc_id", "text", "lang").join(labels, "doc_id").select(
        "toxic", "text", "lang", draw.alias("draw"), F.pmod(draw, F.lit(parts)).cast("int").alias("part"),
        (F.pmod(F.shiftright(draw, 32), F.lit(5)) == 4).alias("checks"))
    # Read in each pass; in an order of its own, so that the same texts give the same network.
    rows = keep(rows.repartition(parts, "part").sortWithinPartitions("part", "draw", "toxic", "text"), "toxicity_rows")
    counts = {(r["checks"], r["toxic"]): r["n"] for r in rows.groupBy("checks", "toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len({toxic for _, toxic in counts}) < 2:
        return None
    learned, checked = (rows.where("not checks"), rows.where("checks")) if len(counts) == 4 else (rows, rows)
    sizes = [sum(n for (checks, toxic), n in counts.items() if toxic == label and not (checks and len(counts) == 4)) for label in (0, 1)]
    # Few texts are gone through more often.
    network = fit(learned, {label: sum(sizes) / 2 / n for label, n in enumerate(sizes)}, int(np.clip(50000 / sum(sizes), 4, 8)))
    found = count_logits(checked, network)
    border = best_cut(*logit_counts(found.groupby(["step", "toxic"], as_index=False)["n"].sum()))
    network.offset = border - np.log(CUT / (1 - CUT))
    thresholds = {}
    for lang, own in found.groupby("lang"):
        if min(own["n"][own["toxic"] == label].sum() for label in (0, 1)) >= 20:
            thresholds[lang] = float(1 / (1 + np.exp(network.offset - best_cut(*logit_counts(own)))))
    return network, thresholds


def logit_counts(found: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return found["step"].to_numpy() / LOGIT_STEPS, found["toxic"].to_numpy(), found["n"].to_numpy()


def score_toxicity(documents: DataFrame, model: tuple[TextNetwork, dict[str, float]] | None, id_col: str = "doc_id",
                   text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Score every whole text; the language only chooses the threshold, never the score.

    Returns one row per input row: the id, score (0 to 1), predicted (1 if score
    >= 0.7), and toxic (score >= the threshold calibrated for the row's language,
    0.7 where there is none). A null text counts as an empty one. Without a
    model every score is 0.
    """
    network, thresholds = model or (None, {})
    shared = documents.sparkSession.sparkContext.broadcast(network)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared.value
        for frame in frames:
            scores = np.zeros(len(frame))
            for block in blocks(frame["text"] if own else [], PLAIN):
                logits = own.logits(block).astype(float)
                scores[block.first:block.first + len(logits)] = 1 / (1 + np.exp(-np.clip(logits, -500, 500)))
            cut = frame["lang"].map(thresholds).fillna(CUT).to_numpy(float)
            yield pd.DataFrame({"id": frame["id"], "score": scores, "predicted": (scores >= CUT).astype(np.int32),
                                "toxic": scores >= cut})

    key = documents.schema[id_col].dataType.simpleString()
    return (documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
            .mapInPandas(score, f"id {key}, score double, predicted int, toxic boolean")
            .withColumnRenamed("id", id_col))


def held_out() -> Column:
    """Whether a document belongs to the third of all ids that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Toxicity of all `documents`, learned from the labelled ones that are not held out."""
    documents = spark.read.parquet(table_path(table_dir, "documents"))
    labels = spark.read.parquet(table_path(table_dir, "labels"))
    scored = score_toxicity(documents, train(documents, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted", "toxic")
