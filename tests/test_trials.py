"""Classifiers of a hyper-parameter grid: gradients, the effect of each setting, and the scores of whole grids."""

import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

from postsift.functions import losses
from postsift.operators import trials
from postsift.operators.trials import Settings
from postsift.plans import learning


@pytest.mark.parametrize("loss", ["CE", "FL", "FLS", "DL"])
@pytest.mark.parametrize("gamma", [0.0, 1.0, 2.0])
def test_slopes_are_those_of_the_row_losses(spark, loss, gamma):
    probs = np.array([[0.7, 0.1, 0.15, 0.05], [0.2, 0.3, 0.1, 0.4]])
    truth = np.eye(4)[[0, 2]]
    step = 1e-5
    changed = [(row, j, sign, *(probs[row] + sign * step * np.eye(4)[j])) for row in (0, 1) for j in range(4) for sign in (-1, 1)]
    frame = spark.createDataFrame([(r, j, s, [float(x) for x in p], (0, 2)[r]) for r, j, s, *p in changed],
                                  "row int, j int, sign int, probs array<double>, y0 int")
    p_t = F.element_at("probs", F.col("y0") + 1)
    value = {"CE": lambda: losses.cross_entropy(p_t), "FL": lambda: losses.focal(p_t, gamma), "DL": lambda: losses.dice(p_t, gamma=gamma),
             "FLS": lambda: losses.focal_smoothed(F.col("probs"), F.col("y0"), gamma, trials.SMOOTH)}[loss]()
    want = np.zeros((2, 4))
    for r in frame.withColumn("loss", value).collect():
        want[r.row, r.j] += r.sign * r.loss / (2 * step)
    np.testing.assert_allclose(trials.loss_slopes(loss, gamma, probs, truth), want, atol=1e-5)


def test_each_setting_changes_the_weights():
    chance = np.random.default_rng(0)
    vectors, classes = chance.normal(size=(40, 3)), chance.integers(1, 5, 40)

    def fit(**changed):
        own = Settings(**changed)
        weights = np.zeros((1, 4, 4))
        for epoch in range(own.epoch):
            weights = trials.descend(weights, vectors, classes, np.ones(40), [own], epoch)
        return weights
    plain = fit()
    np.testing.assert_array_equal(plain, fit())
    for changed in ({"loss": "DL"}, {"gamma": 0.0}, {"lr": 1e-5}, {"epoch": 2}, {"batch_size": 4}, {"weight_decay": 0.5},
                    {"dropout": 0.3}, {"seed": 1}, {"at": "fgm"}, {"at": "awp"}):
        assert np.abs(fit(**changed) - plain).max() > 1e-6, changed
    assert np.abs(fit(at="fgm", adv_lr=0.1) - fit(at="fgm")).max() > 1e-6


def test_trials_fitted_together_equal_trials_fitted_alone(spark):
    chance = np.random.default_rng(1)
    rows = spark.createDataFrame([(str(run), int(c), [float(x) for x in chance.normal(size=3) + c]) for run in (0, 1)
                                  for c in chance.integers(1, 5, 60)], "run string, jobflag int, vector array<double>").coalesce(1)
    different = [Settings(epoch=2), Settings(epoch=3, batch_size=4, dropout=0.1), Settings(epoch=1, at="awp", seed=3)]
    together = trials.fit_trials(rows, different)
    for no, own in enumerate(different):
        alone = trials.fit_trials(rows, [own])
        for run in ("0", "1"):
            np.testing.assert_allclose(together[run][no], alone[run][0], rtol=1e-9)
    assert trials.fit_trials(rows.limit(0), different) == {}
    counts = trials.trial_predictions(rows, together).groupBy("run", "trial").agg(F.sum("n").alias("n")).collect()
    assert {(r.run, r.trial): r.n for r in counts} == {(run, no): 60 for run in ("0", "1") for no in range(3)}


def test_parameters_are_read_or_named_as_unused():
    settings, unused = trials.trial_settings({"lr": "1e-5", "loss": "CE", "gamma": "1", "model_name": "x", "at": "null", "adv_lr": "0.1"})
    assert settings == Settings(lr=1e-5, loss="CE") and unused == ["adv_lr", "gamma", "model_name"]
    for wrong in ({"weight_decay": "none"}, {"lr": "0"}, {"loss": "other"}, {"dropout": "1"}, {"at": "x"}, {"epoch": "0"}):
        with pytest.raises(ValueError):
            trials.trial_settings(wrong)


def test_grid_scores_follow_the_settings(spark, sf001):
    rows = learning.grid_search_run(spark, sf001).collect()
    assert len({(r.grid, r.trial) for r in rows}) == len(rows)
    by_settings = collections.defaultdict(set)
    for r in rows:
        assert 0.5 < r.cv_f1 <= 1
        by_settings[trials.trial_settings(r.params)[0]].add(r.cv_f1)
    assert all(len(found) == 1 for found in by_settings.values())
    assert len({score for found in by_settings.values() for score in found}) > 5
    assert {key for r in rows for key in r.unused} <= {"model_name", "gpu", "mlm_probability", "gamma", "adv_lr"}
