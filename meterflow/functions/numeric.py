"""Null-safe numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip(x: Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi], keeping null as null.

    ``least(greatest(x, lo), hi)`` would turn a null into ``lo``.
    """
    return F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)


def ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null (ANSI-safe)."""
    return F.when(den != 0, F.try_divide(num, den))
