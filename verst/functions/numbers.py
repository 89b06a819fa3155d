"""Numbers that depend on keys alone, so they are the same in every run and partitioning."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def hashed_normal(*keys: str) -> Column:
    """A normally distributed value for each combination of ``keys``."""
    first, second = ((F.pmod(F.xxhash64(F.lit(salt), *keys), F.lit(1 << 52)) + 1) / float((1 << 52) + 1) for salt in (1, 2))
    return F.sqrt(-2 * F.ln(first)) * F.cos(2 * math.pi * second)
