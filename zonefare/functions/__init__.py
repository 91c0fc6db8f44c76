"""Column expressions and reusable aggregate building blocks."""

from zonefare.functions.columns import (
    duration_minutes,
    floored_log,
    hour_bucket,
    nan_to_null,
)
from zonefare.functions.quantiles import approx_quantiles, exact_quantiles, grouped_medians

__all__ = [
    "duration_minutes",
    "floored_log",
    "hour_bucket",
    "nan_to_null",
    "approx_quantiles",
    "exact_quantiles",
    "grouped_medians",
]
