"""Array<double> probability vectors: positions, maxima, softmax, weighted sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

N_CLASSES = 4
LOG_FLOOR = 1e-15


def argmax0(p: Column) -> Column:
    """0-based position of the largest value, the first one on exact ties."""
    return (F.array_position(p, F.array_max(p)) - 1).cast("int")


def pred_label(p: Column) -> Column:
    """Predicted class 1..C: 1 + argmax0."""
    return (argmax0(p) + 1).cast("int")


def value_at(p: Column, pos0: Column) -> Column:
    """Element at a 0-based position given as a Column."""
    return F.element_at(p, (pos0 + 1).cast("int"))


def softmax_of_log(p: Column, floor: float = LOG_FLOOR) -> Column:
    """Softmax of the stand-in logits ln(max(p_c, floor))."""
    z = F.transform(p, lambda x: F.log(F.greatest(x, F.lit(floor))))
    top = F.array_max(z)
    e = F.transform(z, lambda x: F.exp(x - top))
    total = F.aggregate(e, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(e, lambda x: x / total)


def safe_ln(x: Column) -> Column:
    """Natural log with ln(0) = -infinity (Spark's ln gives null there)."""
    return F.when(x <= 0, F.lit(float("-inf"))).otherwise(F.log(x))
