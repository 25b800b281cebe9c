"""Laws of the jobs whose exact output is open (hash-chosen orders, samples, estimates)."""

import collections
import contextlib
import io
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from postsift.functions.hashing import draw_below, unit_draw
from postsift.operators import augment as aug
from postsift.operators import folds as fold_ops
from postsift.operators import rank as rank_ops
from postsift.operators import vocab as voc
from postsift.plans import postings, texts


def test_two_level_rank_equals_row_number(spark):
    df = spark.range(0, 3000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 3001).alias("id"))
    df = df.withColumn("h", F.xxhash64("id"))
    ranked = rank_ops.two_level_rank(df, ["g"], [F.col("h"), F.col("id")], F.shiftright("h", 60), "r")
    from pyspark.sql import Window
    ref = df.withColumn("r2", F.row_number().over(Window.partitionBy("g").orderBy("h", "id")))
    joined = ranked.join(ref, ["g", "id"])
    assert joined.where(F.col("r") != F.col("r2")).count() == 0
    assert joined.count() == 3000


def test_id_buckets_stay_even_with_a_far_off_id(spark):
    ids = spark.range(5000).unionByName(spark.range(1 << 60, (1 << 60) + 1)).select(F.lit("g").alias("g"), "id")
    bucketed = rank_ops.id_bucket(ids, ["g"]).cache()
    assert max(r["count"] for r in bucketed.groupBy("_id_bucket").count().collect()) < 100
    ranked = rank_ops.two_level_rank(bucketed, ["g"], [F.col("id")], F.col("_id_bucket"), "r")
    assert [r["r"] for r in ranked.orderBy("id").collect()] == list(range(1, 5002))


def test_folds_are_balanced_and_stable(spark, sf001):
    folds = postings.prepare_folds(spark, sf001)
    counts = folds.groupBy("jobflag", "fold").count().collect()
    per_class = collections.defaultdict(list)
    for r in counts:
        per_class[r["jobflag"]].append(r["count"])
    for sizes in per_class.values():
        assert max(sizes) - min(sizes) <= 1
    again = postings.prepare_folds(spark, sf001).repartition(7)
    assert folds.select("id", "fold").exceptAll(again.select("id", "fold")).count() == 0
    assert folds.select("id").distinct().count() == folds.count()


def test_fold_assignment_ignores_partitioning(spark, sf001):
    base = postings.labelled_set(spark, sf001).select("id", "jobflag")
    a = fold_ops.stratified_kfold(base.repartition(1)).select("id", "fold")
    b = fold_ops.stratified_kfold(base.repartition(16)).select("id", "fold")
    assert a.exceptAll(b).count() == 0


def _alignments(a, b, syn):
    """Numbers of changed tokens over every way to read b as a with some tokens swapped for synonyms.

    A synonym may hold a space or start with its own head word, so a greedy walk
    can misalign; this keeps every reachable (position in b -> changed counts).
    """
    reach = {0: {0}}
    for tok in a:
        nxt = {}
        for i, counts in reach.items():
            if i < len(b) and b[i] == tok:
                nxt.setdefault(i + 1, set()).update(counts)
            for s in syn.get(tok, ()):
                parts = s.split(" ")
                if s != tok and b[i:i + len(parts)] == parts:
                    nxt.setdefault(i + len(parts), set()).update(c + 1 for c in counts)
        reach = nxt
    return reach.get(len(b), set())


def test_encode_and_content_length(spark, odd):
    enc = texts.encode_sequences(spark, odd)
    cl = {r["id"]: (r["n_tokens"], r["truncated"]) for r in texts.content_length(spark, odd).collect()}
    n_ids = texts.plain_texts(spark, odd).select("id").distinct().count()
    rows = enc.collect()
    assert len(rows) == n_ids
    for r in rows:
        assert len(r["input_ids"]) == 512 and len(r["attention_mask"]) == 512
        n = sum(r["attention_mask"]) - 2
        assert r["input_ids"][0] == 2 and r["input_ids"][n + 1] == 3
        assert all(x == 0 for x in r["input_ids"][n + 2:])
        assert cl[r["id"]][0] == n


def test_vocabulary_matches_brute_force(spark, sf001):
    plain = texts.plain_texts(spark, sf001)
    counts = collections.Counter()
    for r in plain.select(voc.words(F.col("text")).alias("w")).collect():
        counts.update(r["w"])
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:30000]
    got = texts.build_vocabulary(spark, sf001).orderBy("id").collect()
    assert [r["token"] for r in got[:5]] == ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]"]
    assert [(r["token"], r["n"]) for r in got[5:]] == want


def test_tfidf_matches_brute_force(spark, tiny):
    rows = texts.encoding_input(spark, tiny).select("id", voc.words(F.col("text")).alias("w")).collect()
    n = len(rows)
    df = collections.Counter()
    for r in rows:
        df.update(set(r["w"]))
    got = {(r["id"], r["token"]): r["tfidf"] for r in texts.tfidf_features(spark, tiny).collect()}
    for r in rows[:20]:
        tf = collections.Counter(r["w"])
        for w, c in tf.items():
            assert math.isclose(got[(r["id"], w)], c * math.log((n + 1) / (df[w] + 1)), rel_tol=1e-9)


def test_quantiles_and_distinct_estimates_within_stated_error(spark, sf001):
    plain = texts.plain_texts(spark, sf001).where("text is not null") \
        .select("jobflag", F.size(voc.words(F.col("text"))).alias("n"), voc.words(F.col("text")).alias("w"))
    rows = plain.collect()
    by_class = collections.defaultdict(list)
    distinct = collections.defaultdict(set)
    for r in rows:
        by_class[r["jobflag"]].append(r["n"])
        distinct[r["jobflag"]].update(r["w"])
    for r in texts.token_length_quantiles(spark, sf001).collect():
        vals = np.array(by_class[r["jobflag"]])
        assert r["words"] in vals
        assert np.mean(vals <= r["words"]) >= r["q"] - 0.01
        assert np.mean(vals < r["words"]) <= r["q"] + 0.01
    for r in texts.vocabulary_size_estimate(spark, sf001).collect():
        exact = len(distinct[r["jobflag"]])
        assert abs(r["distinct_words"] - exact) <= 0.05 * exact


def test_masking_finds_a_text_before_it_is_repeated(spark):
    ids = [2, 7, 8, 9, 3, *[0] * 507]
    rows = spark.createDataFrame([(5, ids, [1] * 5 + [0] * 507)], "id long, input_ids array<int>, attention_mask array<int>")
    examples = aug.mlm_examples(rows, 20, epochs=40)
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        examples.explain(True)
    optimized = plan.getvalue().split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert "aggregate(" not in optimized.split("Generate explode")[0]
    for r in examples.collect():
        assert [x if y == -100 else y for x, y in zip(r["input_ids"], r["labels"])] == ids
        assert all(y == -100 for y in [r["labels"][0], *r["labels"][4:]])


def test_draws_below_a_share_are_those_of_the_unit_draw(spark):
    for share in (0, 0.1, 0.15, 0.9, 1):
        wrong = spark.range(5000).where(draw_below(share, F.col("id")) != (unit_draw(F.col("id")) < share))
        assert wrong.count() == 0
