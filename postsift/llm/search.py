"""The documents that answer short texts best, ranked by the terms they share (BM25 in whole numbers)."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsift.llm.words import plain_words
from postsift.session import keep, table_path

TOP = 10
FULL = 90  # per cent of a document's length that counts against it
ITEM_CHARACTERS = 1 << 24  # items are answered in rounds of about this size
RARE = 16  # a term is rare if at most one of so many documents has it
PARTS = 256  # the best of all tasks are compared in so many parts first


class Questions(NamedTuple):
    """What each task needs to know: bounded by the text of one round's items."""

    items: list[tuple[np.ndarray, np.ndarray]]  # for each item the numbers of its pairs and of its single terms
    pairs: np.ndarray  # two terms each
    weights: np.ndarray  # by term
    n_documents: int
    n_terms: int


class Postings:
    """An index of some documents: who has each term and each pair of terms, and the most that these can add."""

    def __init__(self, frame: pd.DataFrame, asked: Questions):
        self.size = len(frame)
        counts = frame["terms"].map(len).to_numpy()
        term = np.concatenate([*frame["terms"], np.empty(0, np.int32)]).astype(np.int64)
        tf = np.concatenate([*frame["counts"], np.empty(0, np.int32)]).astype(np.int64)
        length = 100 - FULL + FULL * frame["n"].to_numpy(np.int64) * asked.n_documents // asked.n_terms
        document = np.repeat(np.arange(self.size), counts)
        impact = asked.weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[document]))
        self.keys = term * self.size + document
        order = np.argsort(self.keys)
        self.keys, self.documents, self.impacts = self.keys[order], document[order], impact[order]
        self.edges = np.searchsorted(self.keys, np.arange(len(asked.weights) + 1) * self.size)
        self.term_best = self._best(self.impacts, self.edges)
        self.pair_best = self._joint_best(asked.pairs)

    @staticmethod
    def _best(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """The largest value between each two edges; 0 where there is none."""
        best = np.maximum.reduceat(np.append(values, 0), edges[:-1])
        return np.where(edges[1:] > edges[:-1], best, 0)

    def _joint_best(self, pairs: np.ndarray) -> np.ndarray:
        """The most that a pair adds to one document, from the list of documents that have both terms."""
        n = np.diff(self.edges)
        few, many = np.where(n[pairs[:, 0]] <= n[pairs[:, 1]], pairs.T, pairs.T[::-1])
        pair = np.repeat(np.arange(len(pairs)), n[few])
        at = np.arange(len(pair)) - np.repeat(np.cumsum(n[few]) - n[few], n[few]) + self.edges[few][pair]
        place, both = self._find(many[pair], self.documents[at])
        joint = np.maximum(self.term_best[few], self.term_best[many])
        np.maximum.at(joint, pair[both], self.impacts[at[both]] + self.impacts[place[both]])
        return joint

    def _find(self, terms: np.ndarray | int, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the postings of terms in documents are, and whether there are any."""
        keys = terms * self.size + documents
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return place, self.keys[place] == keys

    def answer(self, asked: Questions, item: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """All documents that reach `least` for an item, and their scores.

        Pairs and single terms are put in order of the most they can add. Documents
        that only have the first of them can't reach `least` and are never looked
        at; the others drop out as soon as what is left can't lift them there.
        """
        pairs, singles = asked.items[item]
        groups = [*asked.pairs[pairs].tolist(), *([t] for t in singles.tolist())]
        bounds = np.concatenate([self.pair_best[pairs], self.term_best[singles]])
        order = np.argsort(bounds)
        reach = np.cumsum(bounds[order])
        needed = int(np.searchsorted(reach, least))
        total = np.zeros(self.size, np.int64)
        for group in order[needed:]:
            for term in groups[group]:
                own = slice(self.edges[term], self.edges[term + 1])
                total[self.documents[own]] += self.impacts[own]
        found = np.flatnonzero(total)
        scores = total[found]
        for k in range(needed - 1, -1, -1):
            able = scores + reach[k] >= least
            found, scores = found[able], scores[able]
            for term in groups[order[k]]:
                place, has = self._find(term, found)
                scores = scores + np.where(has, self.impacts[place], 0)
        able = scores >= least
        return found[able], scores[able]


def term_counts(documents: DataFrame, terms: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """For each document with any term: id, n (all its terms) and those of `terms` that it has, with their counts."""
    shared = documents.sparkSession.sparkContext.broadcast(terms)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for frame in frames:
            rows = []
            for key, text in zip(frame["id"], frame["text"]):
                if words := plain_words(text).split():
                    own = Counter(map(known.get, words))
                    own.pop(None, None)
                    rows.append((key, len(words), list(own), list(own.values())))
            yield pd.DataFrame(rows, columns=["id", "n", "terms", "counts"])

    key = documents.schema[id_col].dataType.simpleString()
    return (documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(count, f"id {key}, n long, terms array<int>, counts array<int>"))


def matched_pairs(terms: list[int], found: np.ndarray, n_documents: int) -> tuple[list[tuple[int, int]], list[int]]:
    """Pair the rare terms, the rarest first, since few documents have both; leave the others single."""
    terms = sorted((t for t in terms if found[t]), key=lambda t: (found[t], t))
    n_rare = sum(bool(found[t] * RARE <= n_documents) for t in terms) // 2 * 2
    return list(zip(terms[:n_rare:2], terms[1:n_rare:2])), terms[n_rare:]


def answer_round(documents: DataFrame, items: list[tuple], top: int, id_col: str, text_col: str, item_type: str) -> DataFrame:
    """The best documents for some items; see search()."""
    spark = documents.sparkSession
    numbers: dict[bytes, int] = {}
    own_terms = [[numbers.setdefault(w, len(numbers)) for w in dict.fromkeys(plain_words(text).split())] for _, text in items]
    counted = keep(term_counts(documents, numbers, id_col, text_col), "search_terms")
    n_documents, n_terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    found = np.zeros(len(numbers), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect():
        found[row["term"]] = row["n"]  # one short row for each term of the items
    weights = [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in found.tolist()]
    pair_numbers: dict[tuple[int, int], int] = {}
    asked = []
    for terms in own_terms:
        pairs, singles = matched_pairs(terms, found, n_documents)
        asked.append((np.array([pair_numbers.setdefault(p, len(pair_numbers)) for p in pairs], np.int64),
                      np.array(singles, np.int64)))
    questions = Questions(asked, np.array(list(pair_numbers), np.int64).reshape(-1, 2), np.array(weights, np.int64),
                          n_documents, n_terms)
    shared = spark.sparkContext.broadcast((questions, [key for key, _ in items]))

    def search_part(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked, names = shared.value
        best: list[list[tuple]] = [[] for _ in names]
        for frame in frames:
            postings, ids = Postings(frame, asked), frame["id"].to_numpy()
            if not len(postings.keys):
                continue
            for item, own in enumerate(best):
                # Equal scores may still win by their id.
                least = -own[-1][0] if len(own) == top else 1
                at, scores = postings.answer(asked, item, least)
                if len(at) > top:
                    able = scores >= np.partition(scores, -top)[-top]
                    at, scores = at[able], scores[able]
                if len(at):
                    best[item] = sorted([*own, *zip((-scores).tolist(), ids[at].tolist())])[:top]
        rows = [(item, names[item], key, -score) for item, own in enumerate(best) for score, key in own]
        yield pd.DataFrame(rows, columns=["item", "item_id", "id", "score"])

    key = documents.schema[id_col].dataType.simpleString()
    rows = counted.where("id is not null and size(terms) > 0").mapInPandas(
        search_part, f"item int, item_id {item_type}, id {key}, score long")
    order = [F.col("score").desc(), F.col("id")]
    part = F.pmod(F.xxhash64("id"), F.lit(PARTS))
    for keys in (["item", part], ["item"]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return rows.select("item_id", "rank", F.col("id").alias(id_col), "score")


def search(documents: DataFrame, items: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id") -> DataFrame:
    """For each item its `top` best documents with a score above 0: item_id, rank, the document's id and score.

    items: `item_col` and `text_col`. Terms are runs of letters and digits of the
    whole texts, only A-Z lower-cased. All documents are ranked, equal scores by id.
    An item without terms (null or empty text) has no answers; repeated items are
    answered once each. Documents without an id count in the statistics but are no
    answers; repeated ones are ranked one by one. Other columns are not read.

    Items are answered in rounds of bounded size. Each round reads the texts once,
    keeps the counts of the terms asked for, and then ranks documents some thousands
    at a time. A task's results are at most `top` rows per item.
    """
    size = items.agg(F.coalesce(F.sum(F.length(text_col)), F.lit(0))).first()[0]
    rounds = max(1, math.ceil(size / ITEM_CHARACTERS))
    number = F.pmod(F.xxhash64(item_col, text_col), F.lit(rounds))
    item_type = items.schema[item_col].dataType.simpleString()
    out = None
    for k in range(rounds):
        own = [tuple(row) for row in items.where(number == k).select(item_col, text_col).collect()]
        answers = answer_round(documents, own, top, id_col, text_col, item_type)
        out = out.unionByName(answers) if out else answers
    return out


def documents_for_benchmark(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten best of all `documents` for each `benchmark` item."""
    found = search(spark.read.parquet(table_path(table_dir, "documents")), spark.read.parquet(table_path(table_dir, "benchmark")))
    return found.select("item_id", "rank", "doc_id", "score")


# The same ranking as one plain statement (DuckDB, tables as views).
DOCUMENTS_FOR_BENCHMARK_SQL = r"""
WITH d AS (SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term FROM documents),
q AS (SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                         '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term FROM benchmark),
n AS (SELECT doc_id, count(*) AS n FROM d GROUP BY doc_id),
s AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS terms FROM n),
tf AS (SELECT doc_id, term, count(*) AS tf FROM d WHERE term IN (SELECT term FROM q) GROUP BY doc_id, term),
w AS (SELECT term, CAST(floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1))) AS BIGINT) AS w FROM tf, s GROUP BY term, docs),
r AS (SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // terms)))) AS BIGINT) AS score
      FROM q JOIN w USING (term) JOIN tf USING (term) JOIN n USING (doc_id), s GROUP BY item_id, doc_id),
k AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank FROM r WHERE score > 0)
SELECT item_id, CAST(rank AS INTEGER) AS rank, doc_id, score FROM k WHERE rank <= 10
"""
