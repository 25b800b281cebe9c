"""Deterministic randomness: every random choice is a hash of row keys.

A hash of (seed, salt, keys...) gives the same value however the data is
partitioned or ordered, and on any retry of a task, unlike rand().
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_53 = float(2 ** 53)


def md5_key(*parts) -> Column:
    """Hex md5 of the parts joined with ':' (strings, numbers or Columns)."""
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    return F.md5(F.concat_ws(":", *cols))


def hash64(*parts) -> Column:
    """A 64-bit hash (xxHash64) of the parts; fast and JVM-side."""
    cols = [p if isinstance(p, Column) else F.lit(p) for p in parts]
    return F.xxhash64(*cols)


def unit_draw(*parts) -> Column:
    """A number in [0, 1) from the hash of the parts (its top 53 bits)."""
    return F.shiftrightunsigned(hash64(*parts), 11).cast("double") / F.lit(TWO_POW_53)


def draw_below(share: float, *parts) -> Column:
    """unit_draw(*parts) < share, compared as whole numbers: one step less for every word of a text."""
    return F.shiftrightunsigned(hash64(*parts), 11) < F.lit(math.ceil(share * TWO_POW_53)).cast("long")


def top_bits(h: Column, bits: int = 16) -> Column:
    """A bucket that is monotone in the signed 64-bit hash h (its top bits)."""
    return F.shiftright(h, 64 - bits).cast("int")
