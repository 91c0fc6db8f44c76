"""Scalar column expressions shared by the operators. All are JVM built-ins."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nan_to_null(col: Column) -> Column:
    """NaN becomes null, so that ``NaN > 0`` cannot pass a validity test."""
    return F.nanvl(col, F.lit(None).cast("double"))


def hour_bucket(ts: Column) -> Column:
    """Naive timestamp truncated to its hour.

    Rebuilt from its fields so the result never depends on the session time
    zone; ``date_trunc`` would go through a zoned timestamp and could move a
    wall-clock hour that falls in a daylight-saving gap.
    """
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def duration_minutes(start: Column, end: Column) -> Column:
    """Signed, fractional minutes from ``start`` to ``end``.

    The difference of two naive timestamps is a day-time interval, computed on
    wall-clock values; ``timestamp_diff`` would go through zoned timestamps and
    lose or gain an hour across a daylight-saving change.
    """
    seconds = (end - start).cast("interval second").cast("decimal(18,6)").cast("double")
    return seconds / F.lit(60.0)


def floored_log(col: Column, floor: float) -> Column:
    """``ln(max(col, floor))`` that keeps null as null (``greatest`` would not)."""
    return F.when(col < F.lit(floor), F.lit(math.log(floor))).otherwise(F.log(col))


def month_start(ts: Column) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.make_date(F.year(ts), F.month(ts), F.lit(1))
