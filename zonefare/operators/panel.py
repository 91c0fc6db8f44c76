"""The hour-by-zone demand panel: one row per (pickup_hour, PULocationID) with trips.

Trips are counted and summed per cell and price before they are shuffled, and so a busy
cell is spread over many tasks. Every statistic, the exact median included, then comes from
these sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonefare.config import DEFAULT, StudyConfig
from zonefare.functions.quantiles import grouped_medians
from zonefare.operators.cleaning import add_calendar_features

PANEL_KEY = ["pickup_hour", "PULocationID"]

_TRIPS_IN_TASK = 100_000

PANEL_COLUMNS = [
    "pickup_hour", "PULocationID", "avg_fare_per_mile", "median_fare_per_mile",
    "avg_distance", "avg_duration_min", "hour", "day_of_week", "is_weekend",
    "rush_hour", "trips", "share_cash", "share_card", "low_trips_flag",
]


def hourly_zone_panel(clean: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Aggregate clean trips into the panel (see module doc)."""
    paid = lambda code: F.when(F.col("payment_type") == code, 1).otherwise(0)  # null or another code stays in the denominator
    has_payment = "payment_type" in clean.columns
    cells = grouped_medians(
        clean, PANEL_KEY, "fare_per_mile", "median_fare_per_mile", "trips",
        price=F.col("fare_per_mile"), distance=F.col("trip_distance"), duration=F.col("trip_duration_min"),
        cash=paid(cfg.cash_code) if has_payment else F.lit(None).cast("int"),
        card=paid(cfg.card_code) if has_payment else F.lit(None).cast("int"),
    )
    each = lambda name: F.col(name) / F.col("trips")
    cells = add_calendar_features(cells, cfg, "pickup_hour", bucket=False).select(
        "*", each("price").alias("avg_fare_per_mile"), each("distance").alias("avg_distance"), each("duration").alias("avg_duration_min"),
        each("cash").alias("share_cash"), each("card").alias("share_card"),
    )
    cells = cells.withColumn("low_trips_flag", (F.col("trips") < cfg.low_volume_trips).cast("int"))
    return cells.select(*PANEL_COLUMNS)


def panel_of_stored(clean: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The panel of trips read from a store, where counting them costs little.

    More trips are dealt to more tasks, so what a task counts and ranks at once does not grow with the store.
    """
    tasks = clean.count() // _TRIPS_IN_TASK + 1
    return hourly_zone_panel(clean.repartition(tasks, *PANEL_KEY), cfg).hint("rebalance")  # fewer files than tasks
