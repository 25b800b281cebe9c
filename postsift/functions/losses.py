"""Row losses of predicted probabilities, chosen by name.

p_t is the probability of the true class. Each function returns a per-row
Column; reductions (mean, sum) are aggregates the caller applies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from postsift.functions.probs import N_CLASSES, safe_ln

INF = float("inf")


def cross_entropy(p_t: Column, weight: Column | None = None) -> Column:
    """-w * ln p_t; p_t = 0 gives +infinity."""
    ce = -safe_ln(p_t)
    return ce if weight is None else weight * ce


def focal(p_t: Column, gamma: float = 2.0, weight: Column | None = None) -> Column:
    """(1 - p_t)^gamma * w * (-ln p_t)."""
    return F.pow(F.lit(1.0) - p_t, F.lit(float(gamma))) * cross_entropy(p_t, weight)


def focal_smoothed(probs: Column, y0: Column, gamma: float = 2.0, smooth: float = 0.1,
                   n_classes: int = N_CLASSES) -> Column:
    """-[(1-s)(1-p_t)^gamma ln p_t + sum over other classes c of s/(C-1) ln p_c]."""
    if n_classes < 2 or gamma < 0:
        raise ValueError("smoothed focal loss needs at least two classes and gamma >= 0")
    off = smooth / (n_classes - 1)

    def term(x: Column, i: Column) -> Column:
        true_term = F.lit(1.0 - smooth) * F.pow(F.lit(1.0) - x, F.lit(float(gamma))) * safe_ln(x)
        other = F.lit(0.0) if off == 0 else F.lit(off) * safe_ln(x)
        return F.when(i == y0, F.lit(0.0) if smooth == 1.0 else true_term).otherwise(other)

    return -F.aggregate(F.transform(probs, term), F.lit(0.0), lambda acc, v: acc + v)


def dice(p_t: Column, alpha: float = 2.0, gamma: float = 1.0) -> Column:
    """Self-adjusting dice loss: q = (1-p_t)^alpha p_t, 1 - (2q + gamma)/(q + 1 + gamma)."""
    q = F.pow(F.lit(1.0) - p_t, F.lit(float(alpha))) * p_t
    return F.lit(1.0) - (F.lit(2.0) * q + F.lit(gamma)) / (q + F.lit(1.0) + F.lit(gamma))


LOSSES: dict[str, Callable[..., Column]] = {
    "cross-entropy": cross_entropy,
    "CEL": cross_entropy,
    "CE": cross_entropy,
    "FL": focal,
    "focal": focal,
    "SFL": focal_smoothed,
    "FLS": focal_smoothed,
    "FLwS": focal_smoothed,
    "DL": dice,
    "dice": dice,
}


def loss_by_name(name: str) -> Callable[..., Column]:
    """The row-loss builder registered under `name`; unknown names are an error."""
    try:
        return LOSSES[name]
    except KeyError:
        raise ValueError(f"unknown loss {name!r}; known: {sorted(LOSSES)}") from None


def reduce_loss(row_loss: Column, reduction: str = "mean", weight: Column | None = None) -> Column:
    """Aggregate a row loss: 'mean' (by the sum of weights when given), 'sum'; 'none' is the row itself."""
    if reduction == "sum":
        return F.sum(row_loss)
    if reduction == "mean":
        return F.sum(row_loss) / F.sum(weight) if weight is not None else F.avg(row_loss)
    raise ValueError(f"unknown reduction {reduction!r}")
