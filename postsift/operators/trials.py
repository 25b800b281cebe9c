"""Many small classifiers with different training settings, fitted in the same passes over the data.

Each trial is a softmax regression on posting vectors, trained by mini-batch
gradient descent. In an epoch every task goes through its own rows, starting from
the same weights, and the results are averaged by rows. So an epoch reads the table
once for all trials and runs, and the driver holds nothing but the weights.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.functions.losses import cross_entropy, dice, focal, loss_by_name
from postsift.functions.probs import N_CLASSES

# Learning rates of grids are meant for large pre-trained encoders; these vectors of length 1 take larger steps.
STEP_PER_RATE = 2.5e4
# Length of an adversarial change at adv_lr 1, as a share of the length of what it changes.
ADVERSE = 0.2
SMOOTH = 0.1


class Settings(NamedTuple):
    """What a trial can set. `at` is the kind of adversarial training: fgm changes the inputs, awp the weights."""
    loss: str = "FL"
    gamma: float = 2.0
    lr: float = 2e-5
    epoch: int = 5
    batch_size: int = 8
    weight_decay: float = 0.01
    dropout: float = 0.0
    seed: int = 0
    at: str = "null"
    adv_lr: float = 1.0


def trial_settings(params: dict[str, str]) -> tuple[Settings, list[str]]:
    """The settings named by a trial's parameters, and the parameters that set nothing. Values out of range are errors."""
    given = {}
    for key in Settings._fields:
        if key in params:
            given[key] = type(Settings._field_defaults[key])(params[key])
    found = Settings(**given)
    loss_by_name(found.loss)
    rules = {"gamma": found.gamma >= 0, "lr": found.lr > 0, "epoch": found.epoch > 0, "batch_size": found.batch_size > 0,
             "weight_decay": found.weight_decay >= 0, "dropout": 0 <= found.dropout < 1, "seed": found.seed >= 0,
             "at": found.at in ("null", "fgm", "awp"), "adv_lr": found.adv_lr >= 0}
    wrong = [f"{key}={getattr(found, key)}" for key, fits in rules.items() if not fits]
    if wrong:
        raise ValueError(f"trial parameters out of range: {', '.join(wrong)}")
    # What the chosen loss or training doesn't read sets nothing either.
    idle = {"gamma"} if loss_by_name(found.loss) is cross_entropy else set()
    idle |= {"adv_lr"} if found.at == "null" else set()
    found = found._replace(**{key: Settings._field_defaults[key] for key in idle})
    return found, sorted(key for key in params if key not in given or key in idle)


def loss_slopes(loss: str, gamma: float | np.ndarray, probs: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Derivative of a row's loss by each of its class probabilities; truth is 1 at the true class, else 0."""
    p = np.maximum(probs, 1e-9)
    rest = np.maximum(1 - p, 1e-9)
    kind = loss_by_name(loss)
    if kind is cross_entropy:
        return -truth / p
    if kind is dice:
        q = rest ** 2 * p
        return -truth * (2 + gamma) / (q + 1 + gamma) ** 2 * (rest ** 2 - 2 * rest * p)
    of_truth = gamma * rest ** (gamma - 1) * np.log(p) - rest ** gamma / p
    if kind is focal:
        return truth * of_truth
    return truth * (1 - SMOOTH) * of_truth - (1 - truth) * SMOOTH / (N_CLASSES - 1) / p


def softmax(logits: np.ndarray) -> np.ndarray:
    shares = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return shares / shares.sum(axis=-1, keepdims=True)


def logit_slopes(weights: np.ndarray, rows: np.ndarray, truth: np.ndarray, importance: np.ndarray,
                 settings: Sequence[Settings]) -> np.ndarray:
    """Derivative of each row's loss by its logits: trials x rows x classes.

    weights: trials x classes x features; rows: trials x rows x features.
    """
    probs = softmax(rows @ weights.transpose(0, 2, 1))
    slopes = np.empty_like(probs)
    for loss in {s.loss for s in settings}:
        own = [no for no, s in enumerate(settings) if s.loss == loss]
        gamma = np.array([settings[no].gamma for no in own])[:, None, None]
        slopes[own] = loss_slopes(loss, gamma, probs[own], truth[own])
    return probs * (slopes - (slopes * probs).sum(axis=-1, keepdims=True)) * importance[..., None]


def unit(values: np.ndarray, axes: tuple[int, ...]) -> np.ndarray:
    return values / np.maximum(np.sqrt((values ** 2).sum(axis=axes, keepdims=True)), 1e-12)


def gradient(weights: np.ndarray, rows: np.ndarray, truth: np.ndarray, importance: np.ndarray,
             settings: Sequence[Settings]) -> np.ndarray:
    """Mean gradient of a batch for each trial, adversarial training included."""
    def mean(at: np.ndarray, of: np.ndarray, trials: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        by_logit = logit_slopes(at, of, truth[trials], importance[trials], [settings[no] for no in trials])
        return by_logit.transpose(0, 2, 1) @ of / of.shape[1], by_logit

    out, by_logit = mean(weights, rows, range(len(settings)))
    size = np.array([s.adv_lr * ADVERSE for s in settings])[:, None, None]
    inputs, parameters = ([no for no, s in enumerate(settings) if s.at == kind] for kind in ("fgm", "awp"))
    if inputs:
        worse = by_logit[inputs] @ weights[inputs]
        worse[..., -1] = 0  # the constant stays
        out[inputs] += mean(weights[inputs], rows[inputs] + size[inputs] * unit(worse, (2,)), inputs)[0]
    if parameters:
        own = weights[parameters]
        length = np.sqrt((own ** 2).sum(axis=(1, 2), keepdims=True))
        out[parameters] = mean(own + size[parameters] * length * unit(out[parameters], (1, 2)), rows[parameters], parameters)[0]
    return out


def descend(weights: np.ndarray, vectors: np.ndarray, classes: np.ndarray, importance: np.ndarray,
            settings: Sequence[Settings], epoch: int) -> np.ndarray:
    """One epoch over some rows for trials of the same batch size; each has an order and a dropout of its own seed."""
    rows = np.column_stack([vectors, np.ones(len(vectors))])
    truth = np.eye(N_CLASSES)[classes - 1]
    chance = {s.seed: np.random.default_rng([s.seed, epoch]) for s in settings}
    order = {seed: own.permutation(len(rows)) for seed, own in chance.items()}
    order = np.stack([order[s.seed] for s in settings])
    rate = np.array([s.lr * STEP_PER_RATE * (1 - epoch / s.epoch) for s in settings])[:, None, None]
    decay = np.array([s.weight_decay for s in settings])[:, None, None] * np.append(np.ones(rows.shape[1] - 1), 0)
    dropout = np.array([s.dropout for s in settings])[:, None, None]
    size = settings[0].batch_size
    for start in range(0, len(rows), size):
        batch = order[:, start:start + size]
        seen = rows[batch]
        if dropout.any():
            luck = {seed: own.random((batch.shape[1], vectors.shape[1])) for seed, own in chance.items()}
            kept = np.stack([luck[s.seed] for s in settings]) >= dropout
            seen[..., :-1] *= kept / (1 - dropout)
        # Shrinking by division can't overshoot, whatever the decay.
        weights = (weights - rate * gradient(weights, seen, truth[batch], importance[batch], settings)) / (1 + rate * decay * 1e-2)
    return weights


def fit_trials(rows: DataFrame, settings: Sequence[Settings]) -> dict[str, np.ndarray]:
    """For each run the weights of all trials: trials x classes x (features + 1), the constant last.

    rows: run, jobflag, vector (all of one length). Classes count alike in each run,
    however many rows they have. The same files and settings give the same weights.
    """
    counts = rows.groupBy("run", "jobflag").agg(F.count(F.lit(1)).alias("n")).collect()
    total = {run: sum(r["n"] for r in counts if r["run"] == run) for run in {r["run"] for r in counts}}
    importance = {run: np.zeros(N_CLASSES) for run in total}
    for r in counts:
        importance[r["run"]][r["jobflag"] - 1] = total[r["run"]] / (N_CLASSES * r["n"])
    if not total:
        return {}
    features = rows.select(F.size("vector")).first()[0] + 1
    weights = {run: np.zeros((len(settings), N_CLASSES, features)) for run in total}

    for epoch in range(max(s.epoch for s in settings)):
        groups: dict[int, list[int]] = {}
        for no, own in enumerate(settings):
            if epoch < own.epoch:
                groups.setdefault(own.batch_size, []).append(no)
        shared = rows.sparkSession.sparkContext.broadcast(weights)  # trials x runs x a few hundred bytes

        def learn(frames: Iterator[pd.DataFrame], epoch=epoch, groups=groups, shared=shared) -> Iterator[pd.DataFrame]:
            now, seen = {}, {}
            for frame in frames:
                for run, part in frame.groupby("run"):
                    own = now.setdefault(run, shared.value[run].copy())
                    seen[run] = seen.get(run, 0) + len(part)
                    classes = part["jobflag"].to_numpy()
                    for trials in groups.values():
                        own[trials] = descend(own[trials], np.stack(part["vector"]), classes, importance[run][classes - 1],
                                              [settings[no] for no in trials], epoch)
            for run, own in now.items():
                active = sorted(no for trials in groups.values() for no in trials)
                yield pd.DataFrame({"run": run, "trial": active, "n": float(seen[run]),
                                    "weights": list(own[active].reshape(len(active), -1))})

        parts = rows.select("run", "jobflag", "vector").mapInPandas(learn, "run string, trial int, n double, weights array<double>")
        means = parts.groupBy("run", "trial").agg(Summarizer.mean(array_to_vector("weights"), F.col("n")).alias("mean"))
        weights = {run: own.copy() for run, own in weights.items()}
        for r in means.select("run", "trial", vector_to_array("mean").alias("mean")).toLocalIterator():
            weights[r["run"]][r["trial"]] = np.reshape(r["mean"], (N_CLASSES, features))
        shared.unpersist()
    return weights


def trial_predictions(rows: DataFrame, weights: dict[str, np.ndarray]) -> DataFrame:
    """run, trial, jobflag, pred, n: how often each trial gives each class, counted in one pass over rows (run, jobflag, vector).

    Rows of a run without weights are left out.
    """
    shared = rows.sparkSession.sparkContext.broadcast(weights)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for run, part in frame.groupby("run"):
                if run not in shared.value:
                    continue
                vectors = np.column_stack([np.stack(part["vector"]), np.ones(len(part))])
                pred = (vectors @ shared.value[run].transpose(0, 2, 1)).argmax(axis=2)
                pairs = (np.arange(len(pred))[:, None] * N_CLASSES + part["jobflag"].to_numpy() - 1) * N_CLASSES + pred
                kind, n = np.unique(pairs, return_counts=True)
                yield pd.DataFrame({"run": run, "trial": kind // N_CLASSES ** 2, "jobflag": kind // N_CLASSES % N_CLASSES + 1,
                                    "pred": kind % N_CLASSES + 1, "n": n})

    return (rows.select("run", "jobflag", "vector").mapInPandas(count, "run string, trial int, jobflag int, pred int, n long")
            .groupBy("run", "trial", "jobflag", "pred").agg(F.sum("n").alias("n")))
