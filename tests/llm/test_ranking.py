"""Drawing documents by importance, judging quality and ranked search, on small rows made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import xxhash

from postsift.llm import importance, quality, search
from tests.compare import duck, rows_of_duck, rows_of_spark, same_multiset

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Odd texts: null, empty, without words, other scripts, marks beyond ASCII, one very long word.
ODD_TEXTS = [None, "", " .,-\n", "Äpfel ÄPFEL und BIRNEN", "漢字 かな。漢字", "a" * 3000 + " b",
             "x y Z_z", "one"]


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def random_texts(n, seed, vocabulary=60):
    rng = random.Random(seed)
    names = ["w%x" % (k * 7919) for k in range(vocabulary)]
    return [" ".join(names[min(int(rng.expovariate(0.08)), vocabulary - 1)] for _ in range(rng.randint(1, 90)))
            for _ in range(n)]


@pytest.mark.parametrize("size", [1, 3, 4, 7, 8, 13, 31, 32, 45, 64, 100, 256, 257, 600])
def test_hashes_and_checksums_of_stretches(size):
    data = np.random.default_rng(size).integers(0, 256, 2000, np.uint8).tobytes()
    starts = np.arange(0, 1400, 37)
    eights = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    own = importance.Stretches(data, eights, starts, size)
    every = np.arange(len(starts))
    assert own.hashes().tolist() == [xxhash.xxh64_intdigest(data[a:a + size]) for a in starts]
    assert own.checksums(every).tolist() == [crc32(data[a:a + size]) for a in starts]


def test_equal_keys_are_told_apart_by_their_bytes(monkeypatch):
    monkeypatch.setattr(importance.Stretches, "hashes", lambda self: np.zeros(len(self.starts), np.uint64))
    texts = random_texts(5, 1)
    counts = Counter()
    for table, owner, singles in importance.word_runs(texts, 2):
        assert singles == sum(len(words(t)) for t in texts)
        for bucket, n in zip(table.buckets, table.counts):
            counts[int(bucket)] += int(n)
    runs = [" ".join(own[i:i + k]) for own in map(words, texts) for k in (1, 2) for i in range(len(own) - k + 1)]
    assert +counts == Counter(crc32(r.encode()) % importance.BUCKETS for r in runs)


@pytest.mark.parametrize("piece", [7, 1 << 17])
def test_draw_by_importance_equals_brute_force(spark, monkeypatch, piece):
    monkeypatch.setattr(importance, "PIECE_WORDS", piece)
    texts = random_texts(300, 2) + ODD_TEXTS
    rows = [(k, t) for k, t in enumerate(texts)] + [(3, texts[3])]  # one row twice
    target = [t for t in random_texts(20, 3, 30)] + [None]

    def features(text):
        own = words(text)
        return [crc32(" ".join(own[i:i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(own) - k + 1)]

    source_counts, target_counts = Counter(), Counter()
    for _, text in rows:
        source_counts.update(features(text))
    for text in target:
        target_counts.update(features(text))
    s, t = source_counts.total(), target_counts.total()
    gain = [math.floor(1000 * math.log((target_counts[b] + 1) * (s + 10_000) / ((source_counts[b] + 1) * (t + 10_000))))
            for b in range(10_000)]
    want = []
    for key, text in rows:
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in features(text))
        want.append([key, len(words(text)), len(features(text)), weight,
                     weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))])
    able = sorted((r for r in want if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    for row in want:
        row.append(None)
    for rank, row in enumerate(able[:len(able) * 20 // 100], 1):
        row[5] = rank
    # A column that clashes with one of the result stays out of it.
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, weight string")
    got = importance.resample(documents, spark.createDataFrame([(t,) for t in target], "text string"), share=0.2)
    got = got.select("doc_id", "n_words", "n_features", "weight", "score", "rank")
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, map(tuple, want)))


def test_draw_of_nothing_and_of_rows_without_ids(spark):
    schema = "doc_id long, text string"
    empty = spark.createDataFrame([], schema)
    some = spark.createDataFrame([(None, "a b c"), (None, None), (1, "a b c")], schema)
    assert importance.resample(empty, empty).count() == 0
    got = {(r["doc_id"], r["n_features"]): r for r in importance.resample(some, empty).collect()}
    assert len(got) == 3 and got[None, 6]["weight"] == got[1, 6]["weight"] and got[None, 0]["weight"] == 0
    assert all(r["rank"] is None for r in got.values())


def noisy(text):
    """Low quality as web texts have it: symbols behind all words."""
    return " ".join(w + "$$$" for w in text.split())


def test_quality_of_texts_not_seen_before(spark):
    texts = random_texts(700, 4)
    rows = [(k, noisy(t) if k % 4 == 0 else t, int(k % 4 > 0)) for k, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score int").repartition(4)
    labels = spark.createDataFrame([(k, q) for k, _, q in rows if k < 500] + [(None, 1), (9, None), (10, 7)], "doc_id long, quality int")
    judge = quality.train(documents, labels)
    got = {r["doc_id"]: r for r in quality.score_quality(documents, judge).collect()}
    held = [(got[k]["predicted"], q) for k, _, q in rows if k >= 500]
    assert len(got) == 700 and np.mean([p == q for p, q in held]) > 0.95
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in got.values())
    odd = spark.createDataFrame(list(enumerate([*ODD_TEXTS, texts[1], texts[1], texts[1] * 2000])), "doc_id long, text string")
    scores = [r["score"] for r in quality.score_quality(odd, judge).orderBy("doc_id").collect()]
    assert scores[0] == scores[1] and scores[-3] == scores[-2] and all(0 <= s <= 1 for s in scores)


def test_quality_without_labels_of_both_kinds(spark):
    documents = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    one_kind = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int")
    assert quality.train(documents, one_kind) is None
    assert [r["score"] for r in quality.score_quality(documents, None).collect()] == [0.5, 0.5]
    assert quality.score_quality(documents.limit(0), None).count() == 0
    # Two tiny texts are too few for a dictionary of what is frequent; they still give a judge.
    both = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    assert quality.score_quality(documents, quality.train(documents, both)).count() == 2


def best_by_brute_force(rows, items, top):
    own = {k: Counter(words(t)) for k, t in rows if words(t)}
    n_documents, n_terms = len(own), sum(c.total() for c in own.values())
    out = []
    for item, text in items:
        scores = []
        for k, counts in own.items():
            length = 10 + 90 * counts.total() * n_documents // n_terms
            score = 0
            for term in set(words(text)) & set(counts):
                df = sum(term in c for c in own.values())
                weight = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1)))
                score += weight * (10 ** 9 * counts[term] // (1000 * counts[term] + 8 * length))
            if score > 0:
                scores.append((-score, k))
        out += [(item, rank, k, -score) for rank, (score, k) in enumerate(sorted(scores)[:top], 1)]
    return out


@pytest.mark.parametrize("batch, characters", [(17, 1 << 24), (10_000, 500)])
def test_search_equals_brute_force(spark, monkeypatch, batch, characters):
    monkeypatch.setattr(search, "ITEM_CHARACTERS", characters)  # in the second case, several rounds
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)  # so many documents are indexed together
    try:
        texts = random_texts(250, 5, 300)
        rows = list(enumerate(texts + ODD_TEXTS + texts[:40]))  # copies have equal scores
        items = list(enumerate(random_texts(25, 6, 300) + [None, "", "nowhere", "ÄPFEL one"]))
        got = search.search(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, score int").repartition(3),
                            spark.createDataFrame(items, "item_id long, text string"), top=5)
        assert same_multiset([tuple(r) for r in got.collect()], best_by_brute_force(rows, items, 5))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_pairs_bound_scores_more_tightly_than_single_terms():
    # Two rare terms that never stand together: a document can have only one of them.
    import pandas as pd
    frame = pd.DataFrame({"n": [10, 10, 10], "terms": [[0], [1], [2]], "counts": [[1], [1], [1]]})
    asked = search.Questions([(np.array([0]), np.array([2]))], np.array([[0, 1]]), np.array([50, 60, 10]), 3, 30)
    postings = search.Postings(frame, asked)
    assert postings.pair_best.tolist() == [postings.term_best[1]]
    # More than any of the three can reach, though less than both terms together.
    found, _ = postings.answer(asked, 0, int(postings.term_best[1] + postings.term_best[2] + 1))
    assert len(found) == 0


def test_search_without_documents_or_items(spark):
    documents = spark.createDataFrame([(None, "a b"), (2, "a c")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "a c")], "item_id string, text string")
    assert search.search(documents.limit(0), items).count() == 0
    assert search.search(documents, items.limit(0)).count() == 0
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in search.search(documents, items).collect()] == [("q", 1, 2)]


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_search_equals_sql(spark, request, folder):
    table_dir = request.getfixturevalue(folder)
    got = search.documents_for_benchmark(spark, table_dir)
    con = duck(table_dir)
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{table_dir}/{name}.parquet')")
    want = rows_of_duck(con, search.DOCUMENTS_FOR_BENCHMARK_SQL, got.columns)
    assert same_multiset(rows_of_spark(got, got.columns), want)
