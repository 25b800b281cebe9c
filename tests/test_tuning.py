"""Searches on stored probabilities and extended fold tables: their results computed again in plain Python."""

import glob
import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from postsift.operators import folds as fold_ops
from postsift.operators import metrics
from postsift.plans import postings, recipes, scores, tuning


def macro_f1(truth, pred):
    found = [(np.sum((truth == c) & (pred == c)), np.sum(truth == c) + np.sum(pred == c)) for c in (1, 2, 3, 4)]
    return np.mean([2 * hits / n for hits, n in found if n])


@pytest.fixture(scope="module")
def oof(spark, tiny):
    return scores.oof(spark, tiny).select("model", "id", "jobflag", "probs").toPandas()


def shared_rows(oof, models):
    """Labels and stacked probabilities (model, id, class) of the ids that all models have."""
    tables = [oof[oof.model == m].set_index("id") for m in models]
    ids = sorted(set.intersection(*[set(t.index) for t in tables]))
    return np.array(ids), tables[0].loc[ids].jobflag.to_numpy(), np.stack([np.stack(t.loc[ids].probs) for t in tables])


def blended(weights, models, probs):
    return sum(weights[m] * p for m, p in zip(models, probs)).argmax(axis=1) + 1


def test_search_trace_ends_at_the_chosen_weights(spark, tiny, oof):
    trace = tuning.blend_search_trace(spark, tiny).toPandas().sort_values("candidate")
    models = scores.BLEND_MODELS
    _, truth, probs = shared_rows(oof, models)
    assert list(trace.candidate) == list(range(1, len(trace) + 1)) and (trace.best == trace.macro_f1.cummax()).all()
    for row in trace.iloc[::97].itertuples():
        assert sum(row.weights.values()) == pytest.approx(1, abs=1e-9) and min(row.weights.values()) >= 0
        assert row.macro_f1 == pytest.approx(macro_f1(truth, blended(row.weights, models, probs)), abs=1e-9)
    assert all(any(w[m] == 1 for w in trace.weights) for m in models)
    assert scores.blend_ensemble(spark, tiny).first()["score"] == trace.best.iloc[-1]


def test_held_out_blend_scores(spark, tiny, oof):
    got = tuning.blend_holdout_scores(spark, tiny).toPandas()
    models = list(scores.SUBMISSION_BLEND)
    ids, truth, probs = shared_rows(oof, models)
    stored = pd.read_parquet(f"{tiny}/fold_tables.parquet").query("k == 4 and seed == 3").drop_duplicates("id").set_index("id").fold
    folds = stored.reindex(ids).to_numpy()
    assert sorted(got.fold) == sorted(set(folds[~np.isnan(folds)]))
    for row in got.itertuples():
        held = folds == row.fold
        assert (row.n_held, row.n_search) == (held.sum(), (~held).sum())
        pred = blended(row.weights, models, probs)
        assert row.f1_search == pytest.approx(macro_f1(truth[~held], pred[~held]), abs=1e-9)
        assert row.f1_held == pytest.approx(macro_f1(truth[held], pred[held]), abs=1e-9)


def test_class_factors_beat_simple_ones(spark, tiny, oof, tmp_path):
    got = tuning.class_factor_submission(spark, tiny, out_dir=str(tmp_path)).toPandas()
    own = oof[oof.model == scores.PSEUDO_LABEL_MODEL]
    truth, probs = own.jobflag.to_numpy(), np.stack(own.probs)

    def f1(factors):
        return macro_f1(truth, (probs * factors).argmax(axis=1) + 1)
    factors = np.array(got.factors[0])
    simple = [np.where(np.arange(4) == c, f, 1.0) for c in range(4) for f in (0.5, 1, 2)]
    assert (factors > 0).all() and f1(factors) >= max(map(f1, simple)) - 1e-12
    averaged = scores.average_folds(spark, tiny).where(F.col("model") == scores.PSEUDO_LABEL_MODEL).toPandas().set_index("id").probs
    assert sorted(got.id) == sorted(averaged.index)
    assert all(r.label == (np.array(averaged[r.id]) * factors).argmax() + 1 for r in got.itertuples())
    record = json.loads(open(glob.glob(f"{tmp_path}/*/result/part*")[0]).read())
    assert record["macro_f1"] == pytest.approx(f1(factors)) and record["macro_f1_equal"] == pytest.approx(f1(np.ones(4)))


def test_temperatures_have_the_lowest_loss(spark, tiny, oof, tmp_path):
    got = tuning.calibrate_predictions(spark, tiny, str(tmp_path)).toPandas().set_index("model")
    assert set(got.index) == set(oof.model)
    for model, own in oof.groupby("model"):
        logs, truth = np.log(np.maximum(np.stack(own.probs), 1e-15)), own.jobflag.to_numpy() - 1

        def loss(t):
            raised = np.exp(logs / t)
            return -np.log(raised[np.arange(len(own)), truth] / raised.sum(axis=1)).mean()
        row = got.loc[model]
        assert row.n == len(own) and 0.1 <= row.temperature <= 10 + 1e-9
        assert row.loss_after == pytest.approx(loss(row.temperature), abs=1e-9) and row.loss_before == pytest.approx(loss(1), abs=1e-9)
        assert row.loss_after <= min(loss(t) for t in np.geomspace(0.1, 10, 2000)) + 1e-6 and row.loss_after <= row.loss_before
    written = spark.read.parquet(glob.glob(f"{tmp_path}/*/predictions")[0])
    assert written.count() == scores.store(spark, tiny).count()
    assert written.where(F.abs(F.aggregate("probs", F.lit(0.0), lambda a, x: a + x) - 1) > 1e-9).count() == 0
    assert metrics.best_temperatures(scores.oof(spark, tiny).limit(0)) == {}


@pytest.mark.parametrize("sizes, n", [([0, 0, 0, 0], 10), ([5, 2, 9, 2], 3), ([5, 2, 9, 2], 40), ([1, 1, 1, 1], 0)])
def test_new_rows_level_the_folds(sizes, n):
    for first in range(4):
        shares = fold_ops.shares_of_new(sizes, n, first)
        ends = [s + new for s, new in zip(sizes, shares)]
        assert sum(shares) == n and all(end <= min(ends) + 1 for end, new in zip(ends, shares) if new)


def test_extended_folds_move_nothing(spark, tiny, odd):
    for table_dir in (tiny, odd):
        got = postings.extend_fold_table(spark, table_dir).toPandas()
        labelled = scores.labelled_set(spark, table_dir).select("id", "jobflag").toPandas()
        stored = pd.read_parquet(f"{table_dir}/fold_tables.parquet").query("k == 4 and seed == 3").drop_duplicates("id").set_index("id").fold
        assert sorted(got.id) == sorted(labelled.id) and got.fold.between(0, 3).all()
        kept = got[~got.added]
        assert (kept.fold.to_numpy() == stored[kept.id].to_numpy()).all() and not set(got[got.added].id) & set(stored.index)
        again = fold_ops.extend_folds(spark.createDataFrame(labelled), spark.createDataFrame(got[["id", "fold"]])).toPandas()
        assert not again.added.any() and dict(zip(again.id, again.fold)) == dict(zip(got.id, got.fold))
    # With nothing stored, classes and totals are even.
    new = fold_ops.extend_folds(spark.createDataFrame(labelled), spark.createDataFrame([], "id long, fold int")).toPandas()
    sizes = new.groupby(["jobflag", "fold"]).size().unstack(fill_value=0)
    assert (sizes.max(axis=1) - sizes.min(axis=1) <= 1).all() and np.ptp(sizes.sum()) <= 1


def test_recipes_fit_on_the_stated_rows(spark, tiny):
    got = recipes.compare_recipes(spark, tiny).toPandas().set_index(["recipe", "fold"])
    folds = postings.fold_table(spark, tiny).select("jobflag", "fold").toPandas()
    assert len(got) == 28
    for (recipe, fold), row in got.iterrows():
        side = folds[folds.fold != fold].jobflag.value_counts()
        assert row.n_valid == (folds.fold == fold).sum() and row.gain == pytest.approx(row.macro_f1 - got.loc[("plain", fold)].macro_f1)
        if recipe in "lsm":
            assert row.n_train == len(side) * side.max()
        elif recipe != "pseudo":
            assert row.n_train == side.sum()
