"""Score spread, choice of blend members and deciding words, against brute force on small tables."""

import itertools

import numpy as np
import pandas as pd
import pytest

from postsift.operators import metrics
from postsift.operators import model as ml
from postsift.plans import findings, scores


def macro_f1(truth, pred):
    found = [(np.sum((truth == c) & (pred == c)), np.sum(truth == c) + np.sum(pred == c)) for c in (1, 2, 3, 4)]
    return np.mean([2 * hits / n for hits, n in found if n])


@pytest.fixture(scope="module")
def oof(spark, sf001):
    return scores.oof(spark, sf001).select("model", "id", "fold", "jobflag", "probs", "pred").toPandas()


def test_spread_equals_drawing_rows_anew(spark, oof):
    rng = np.random.default_rng(5)
    chosen = oof[oof.model.isin(sorted(oof.model.unique())[:2])]
    right = chosen[chosen.model == chosen.model.iloc[0]].assign(model="always right")
    right["pred"] = right.jobflag
    rows = spark.createDataFrame(pd.concat([chosen, right])[["model", "jobflag", "pred"]])
    got = metrics.macro_f1_spread(metrics.confusion_matrix(rows)).toPandas().set_index("model")
    assert got.loc["always right", ["se", "lo", "hi"]].tolist() == [0, 1, 1]
    for name, own in chosen.groupby("model"):
        truth, pred = own.jobflag.to_numpy(), own.pred.to_numpy()
        drawn = np.sort([macro_f1(truth[at], pred[at]) for at in rng.integers(0, len(own), (4000, len(own)))])
        row = got.loc[name]
        assert row.n == len(own) and row.macro_f1 == pytest.approx(macro_f1(truth, pred), abs=1e-12)
        assert row.se == pytest.approx(drawn.std(), rel=0.1)
        # In ranks of the drawn scores, with some room for their own chance.
        assert 0.013 < np.mean(drawn <= row.lo) and np.mean(drawn < row.lo) < 0.037
        assert 0.963 < np.mean(drawn <= row.hi) and np.mean(drawn < row.hi) < 0.987


def greedy(table, models):
    """Members by trying every model at every step; table: id -> (truth, {model: probs})."""
    truth = np.array([t for t, _ in table])
    chosen, best = [], 0.0
    while len(chosen) < len(models):
        tried = []
        for new in models:
            if new not in chosen:
                sums = np.array([np.sum([p[name] for name in (*chosen, new)], axis=0) for _, p in table])
                tried.append((macro_f1(truth, sums.argmax(axis=1) + 1), new))
        top = max(score for score, _ in tried)
        if top <= best + 1e-12:
            break
        best, new = next((s, name) for s, name in tried if s >= top - 1e-12)
        chosen.append(new)
        yield new, best


def test_members_equal_a_search_by_brute_force(spark, oof, sf001):
    models = sorted(oof.model.unique())
    common = oof.groupby("id").filter(lambda own: own.model.nunique() == len(models))
    table = [(own.jobflag.iloc[0], dict(zip(own.model, map(np.array, own.probs)))) for _, own in common.groupby("id")]
    want = list(greedy(table, models))
    got = findings.select_ensemble_members(spark, sf001).orderBy("step").collect()
    assert [(r["step"], r["model"]) for r in got] == [(k, name) for k, (name, _) in enumerate(want, 1)]
    assert [r["macro_f1"] for r in got] == pytest.approx([score for _, score in want], abs=1e-12)


def test_deciding_words_equal_scoring_without_them(spark):
    words = [["tensor", "model", "data"], ["deploy", "server"], ["model", "paper"], ["coffee", "desk"]]
    # Run '0' sees no row of class 4 in the second case.
    for n_classes in (4, 3):
        rows = [(i, i % n_classes + 1, 9, words[i % n_classes] + ["the"] * (i % 3)) for i in range(24)]
        folds = spark.createDataFrame(rows, "id long, jobflag int, fold int, tokens array<string>")
        model = ml.fit_runs(folds, runs=["A"], num_features=1 << 12)["A"]
        texts = {1: ["model", "tensor", "tensor", "the", "server"], 2: ["unknown"], 3: [], 4: ["coffee", "desk", "coffee"]}
        test = spark.createDataFrame(list(texts.items()), "id long, tokens array<string>")
        got = ml.deciding_words(model, test, 3).toPandas()

        shorter = [(i, w, [t for t in own if t != w]) for i, own in texts.items() for w in {None, *own}]
        probs = {(r["id"], r["word"]): r["probs"] for r in ml.class_probs(model, spark.createDataFrame(
            shorter, "id long, word string, tokens array<string>")).collect()}
        want = []
        for i, own in texts.items():
            label = int(np.argmax(probs[i, None]))
            drops = sorted((probs[i, w][label] - probs[i, None][label], w) for w in set(own))
            want += [(i, rank, w, label + 1, probs[i, None][label], -d) for rank, (d, w) in
                     enumerate(itertools.takewhile(lambda x: x[0] < -1e-12, drops[:3]), 1)]
        got = got[got["drop"] > 1e-12].sort_values(["id", "rank"])
        assert list(zip(got.id, got["rank"], got.word, got.label)) == [w[:4] for w in want]
        assert np.allclose(got[["p_label", "drop"]], [w[4:] for w in want], atol=1e-9)


def test_explained_words_stand_in_their_postings(spark, tiny):
    rows = findings.explain_predictions(spark, tiny).toPandas()
    assert rows.groupby("id")["rank"].apply(lambda r: sorted(r) == list(range(1, len(r) + 1))).all()
    assert (rows["drop"] > 0).all() and (rows["drop"] <= rows.p_label).all() and rows["rank"].max() <= 5
    assert (rows.groupby("id")[["label", "p_label"]].nunique() == 1).all(axis=None)
