"""Jobs without a SQL statement, checked against brute-force Python over collected rows."""

import collections
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from postsift.operators import vocab as voc
from postsift.plans import learning, postings, scores, texts


def _class_words(spark, table_dir):
    """(jobflag, words) per row of L's plain text."""
    rows = texts.labelled_texts(spark, table_dir).select("jobflag", voc.words(F.col("text")).alias("w")).collect()
    return [(r["jobflag"], r["w"]) for r in rows]


def _top_words(rows, k, exclude=frozenset()):
    n, docs = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for y, ws in rows:
        n[y].update(w for w in ws if w not in exclude)
        docs[y].update(set(ws) - exclude)
    out = {}
    for y in n:
        ranked = sorted(n[y].items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:k]
        out[y] = [(w, c, docs[y][w]) for w, c in ranked]
    return out


def test_class_term_frequencies(spark, sf001):
    rows = _class_words(spark, sf001)
    want = _top_words(rows, 20)
    sizes = collections.Counter(y for y, _ in rows)
    got = collections.defaultdict(list)
    for r in texts.class_term_frequencies(spark, sf001).orderBy("jobflag", "rank").collect():
        got[r["jobflag"]].append((r["word"], r["n"], r["docs"]))
        assert r["share"] == pytest.approx(r["docs"] / sizes[r["jobflag"]])
    assert dict(got) == want


def test_oov_terms(spark, sf001):
    small = {r["token"] for r in texts.vocabulary(spark, sf001, 2000).collect()}
    want = _top_words(_class_words(spark, sf001), 50, frozenset(small))
    got = collections.defaultdict(list)
    for r in texts.oov_terms(spark, sf001).orderBy("jobflag", "rank").collect():
        got[r["jobflag"]].append((r["word"], r["n"], r["docs"]))
    assert dict(got) == {y: v for y, v in want.items() if v}


def test_text_length_profile(spark, odd):
    rows = texts.plain_texts(spark, odd).select("jobflag", "text", voc.words(F.col("text")).alias("w")).collect()
    got = {r["jobflag"]: r for r in texts.text_length_profile(spark, odd).collect()}
    assert sorted(got) == [0, 1, 2, 3, 4]
    for y in range(5):
        mine = [r for r in rows if r["jobflag"] == y and r["text"] is not None]
        g = got[y]
        assert g["n_docs"] == len(mine)
        if not mine:
            assert g["chars_avg"] is None and g["share_over_510"] is None
            continue
        assert g["n_empty"] == sum(1 for r in mine if not r["w"])
        # Lengths in code points: Python's len of a str.
        assert g["chars_avg"] == pytest.approx(np.mean([len(r["text"]) for r in mine]))
        assert g["words_avg"] == pytest.approx(np.mean([len(r["w"]) for r in mine]))
        assert g["words_max"] == max(len(r["w"]) for r in mine)
        assert g["over_510"] == sum(1 for r in mine if len(r["w"]) > 510)


def test_predicted_class_shares(spark, odd):
    oof = scores.oof(spark, odd).select("model", "pred", "jobflag").toPandas()
    avg = scores.average_folds(spark, odd).select("model", "pred").toPandas()
    got = {(r["model"], r["split"], r["jobflag"]): r for r in scores.predicted_class_shares(spark, odd).collect()}
    for split, frame in (("valid", oof), ("test", avg)):
        for model, g in frame.groupby("model"):
            for c in range(1, 5):
                r = got[(model, split, c)]
                assert r["n_pred"] == (g.pred == c).sum()
                assert r["share_pred"] == pytest.approx((g.pred == c).mean())
                if split == "valid":
                    assert r["share_true"] == pytest.approx((g.jobflag == c).mean())
                else:
                    assert r["share_true"] is None
    assert len(got) == 4 * (oof.model.nunique() + avg.model.nunique())


def _macro_f1(y, p):
    f1s = []
    for c in range(1, 5):
        tp = int(((y == c) & (p == c)).sum())
        fp = int(((y != c) & (p == c)).sum())
        fn = int(((y == c) & (p != c)).sum())
        if tp + fp + fn:
            f1s.append(2 * tp / (2 * tp + fp + fn))
    return float(np.mean(f1s))


def test_model_leaderboard(spark, sf001):
    oof = scores.oof(spark, sf001).toPandas()
    n_labelled = postings.labelled_set(spark, sf001).count()
    board = scores.model_leaderboard(spark, sf001).toPandas().set_index("model")
    for model, g in oof.groupby("model"):
        r = board.loc[model]
        per_fold = [_macro_f1(f.jobflag.values, f.pred.values) for _, f in g.groupby("fold")]
        assert r.n_folds == len(per_fold)
        assert r.cv_f1 == pytest.approx(np.mean(per_fold))
        assert r.pooled_f1 == pytest.approx(_macro_f1(g.jobflag.values, g.pred.values))
        assert r.accuracy == pytest.approx((g.pred == g.jobflag).mean())
        assert r.coverage == pytest.approx(len(g) / n_labelled)
    ranked = board.sort_values(["cv_f1"], ascending=False)
    assert list(board.sort_values("rank").index) == list(
        sorted(board.index, key=lambda m: (-board.loc[m, "cv_f1"], m)))
    assert ranked.cv_f1.is_monotonic_decreasing


def _aligned(spark, table_dir, models):
    oof = scores.oof(spark, table_dir).where(F.col("model").isin(models)).toPandas()
    wide = oof.pivot_table(index="id", columns="model", values="probs", aggfunc="first").dropna()
    labels = oof.drop_duplicates("id").set_index("id").jobflag.loc[wide.index].values
    stack = np.stack([np.stack(wide[m].values) for m in models])  # models x rows x classes
    return stack, labels, wide.index.values


def test_blend_ensemble_beats_equal_weights_and_single_models(spark, sf001):
    models = scores.BLEND_MODELS
    got = scores.blend_ensemble(spark, sf001, models).toPandas()
    w = got.set_index("model").weight.loc[models].values
    assert w.sum() == pytest.approx(1.0, abs=1e-9) and (w >= 0).all()
    stack, y, _ = _aligned(spark, sf001, models)

    def score(weights):
        blend = np.tensordot(weights, stack, axes=1)
        return _macro_f1(y, blend.argmax(axis=1) + 1)
    assert got.score[0] == pytest.approx(score(w))
    assert got.score[0] >= score(np.full(len(models), 1 / len(models))) - 1e-12
    for i in range(len(models)):
        assert got.score[0] >= score(np.eye(len(models))[i]) - 1e-12


def test_logloss_blend_is_the_simplex_minimum(spark, sf001):
    models = scores.BLEND_MODELS
    got = scores.blend_weights_logloss(spark, sf001, models).toPandas()
    stack, y, ids = _aligned(spark, sf001, models)
    weights = postings.sample_weights(spark, sf001).toPandas().set_index("id").weight.loc[ids].values

    def objective(w):
        blend = np.tensordot(w, stack, axes=1)
        blend = blend / blend.sum(axis=1, keepdims=True)
        p = np.clip(blend[np.arange(len(y)), y - 1], 1e-15, 1 - 1e-15)
        return float((weights * -np.log(p)).sum() / weights.sum())
    w = got.set_index("model").weight.loc[models].values
    assert got.objective[0] == pytest.approx(objective(w), abs=1e-9)
    # No point of a fine grid on the simplex, nor a small step from the answer, is lower.
    steps = 40
    grid = [np.array(c) / steps for c in itertools.product(range(steps + 1), repeat=len(models))
            if sum(c) == steps]
    assert min(objective(g) for g in grid) >= got.objective[0] - 1e-6
    for i, j in itertools.permutations(range(len(models)), 2):
        d = np.zeros(len(models))
        d[i], d[j] = 1e-3, -1e-3
        if (w + d).min() >= 0:
            assert objective(w + d) >= got.objective[0] - 1e-9


def test_training_beats_the_majority_class_on_held_out_rows(spark, sf001, tmp_path):
    oof = learning.train_cross_validated(spark, sf001, str(tmp_path)).toPandas()
    probs = np.stack(oof.probs.values)
    assert np.allclose(probs.sum(axis=1), 1.0, atol=1e-9) and (probs >= 0).all()
    assert ((probs.argmax(axis=1) + 1) == oof.pred.values).all()
    majority = oof.jobflag.value_counts().idxmax()
    assert _macro_f1(oof.jobflag.values, oof.pred.values) > _macro_f1(
        oof.jobflag.values, np.full(len(oof), majority))


def test_bigram_model_is_a_distribution_per_context(spark, tiny):
    lm = learning.pretrain_language_model(spark, tiny).toPandas()
    assert set(lm.run) == {"0", "1", "2", "3", "A"}
    assert (lm.prob > 0).all() and (lm.prob <= 1).all()
    # Over the observed next words only, a context keeps less than all of its mass.
    mass = lm.groupby(["run", "context"]).prob.sum()
    assert (mass <= 1 + 1e-9).all()


def test_embeddings_cover_every_posting_per_run(spark, tiny):
    vectors = learning.pretrain_embeddings(spark, tiny).toPandas()
    ids = set(postings.labelled_set(spark, tiny).toPandas().id)
    ids |= set(spark.read.parquet(f"{tiny}/test_posts.parquet").toPandas().id)
    for run, g in vectors.groupby("run"):
        assert set(g.id) == ids
        assert {len(v) for v in g.vector} == {32}
        assert all(math.isfinite(x) for v in g.vector for x in v)
