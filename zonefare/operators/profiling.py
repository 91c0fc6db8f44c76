"""Exploratory tables over clean trips and the panel.

All are aggregations whose output is small (bins, zones, hours, a 7 x 24
grid); their inputs are scanned once and combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonefare.config import DEFAULT, StudyConfig
from zonefare.functions.columns import month_start
from zonefare.functions.quantiles import exact_quantiles, grouped_medians

QUARTILES = [0.25, 0.5, 0.75]


def panel_extent(panel: DataFrame) -> DataFrame:
    return panel.agg(
        F.count(F.lit(1)).alias("panel_rows"),
        F.min("pickup_hour").alias("first_hour"),
        F.max("pickup_hour").alias("last_hour"),
    )


def describe_column(df: DataFrame, col: str, cfg: StudyConfig = DEFAULT, integral: bool = False) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of one column."""
    moments = df.agg(
        F.count(col).alias("count"),
        F.avg(F.col(col).cast("double")).alias("mean"),
        F.stddev_samp(F.col(col).cast("double")).alias("std"),
        F.min(col).alias("min"),
        F.max(col).alias("max"),
    )
    quartiles = exact_quantiles(df, col, QUARTILES, ["p25", "p50", "p75"])
    # One row of three scalars; taking them to the driver avoids a cross join.
    row = quartiles.first()
    lows = [F.lit(row[c]).cast("double").alias(c) for c in ["p25", "p50", "p75"]]
    mn, mx = F.col("min"), F.col("max")
    if not integral:
        mn, mx = mn.cast("double"), mx.cast("double")
    return moments.select("count", "mean", "std", mn.alias("min"), *lows, mx.alias("max"))


def histogram(df: DataFrame, col: str, bins: int = 60) -> DataFrame:
    """Equal-width bin counts over ``[min, max]``; all ``bins`` rows, empty ones included.

    A constant column gets the span ``value +/- 0.5``. The maximum falls in the
    last bin. Bin edges are ``lo + i * (hi - lo) / bins``; a value's bin is
    found arithmetically and then corrected against those edges so that
    rounding never puts it on the wrong side of one.
    """
    spark = df.sparkSession
    v = F.col(col).cast("double")
    lo, hi = df.agg(F.min(v), F.max(v)).first()
    bin_ids = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        edges = bin_ids.select("bin", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"))
        return edges.withColumn("count", F.lit(0).cast("long"))
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    span = hi - lo

    def edge(i):
        return F.when(i >= bins, F.lit(hi)).otherwise(F.lit(lo) + i.cast("double") * F.lit(span) / F.lit(float(bins)))

    raw_idx = F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(span) * F.lit(float(bins))).cast("int"), F.lit(0)), F.lit(bins - 1))
    idx = F.when(v < edge(raw_idx), raw_idx - 1).when(
        (v >= edge(raw_idx + 1)) & (raw_idx < bins - 1), raw_idx + 1
    ).otherwise(raw_idx)
    counts = df.where(v.isNotNull()).select(idx.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    edges = bin_ids.select("bin", edge(F.col("bin")).alias("lower"), edge(F.col("bin") + 1).alias("upper"))
    return edges.join(F.broadcast(counts), "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("count", F.lit(0).cast("long")).alias("count")
    )


def weekday_hour_heatmap(panel: DataFrame) -> DataFrame:
    """Total trips by weekday (rows, always 7) and hour (columns h0..h23)."""
    pivoted = panel.groupBy("day_of_week").pivot("hour", list(range(24))).agg(F.sum("trips").cast("long"))
    days = panel.sparkSession.range(7).select(F.col("id").cast("int").alias("day_of_week"))
    cols = [F.col(f"`{h}`").cast("long").alias(f"h{h}") if str(h) in pivoted.columns else F.lit(None).cast("long").alias(f"h{h}") for h in range(24)]
    return days.join(pivoted, "day_of_week", "left").select("day_of_week", *cols)


def zone_volume(panel: DataFrame) -> DataFrame:
    return panel.groupBy("PULocationID").agg(F.sum("trips").cast("long").alias("total_trips"))


def top_zones(panel: DataFrame, k: int = 15) -> DataFrame:
    order = [F.desc("total_trips"), F.asc("PULocationID")]
    top = zone_volume(panel).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "PULocationID", "total_trips")


def extreme_cells(panel: DataFrame, k: int = 10, fewest: bool = False) -> DataFrame:
    """The ``k`` cells with most (or fewest) trips; ties by hour, then zone."""
    trips = F.asc("trips") if fewest else F.desc("trips")
    order = [trips, F.asc("pickup_hour"), F.asc("PULocationID")]
    top = panel.orderBy(*order).limit(k)
    cols = ["pickup_hour", "PULocationID", "trips", "avg_fare_per_mile"] + (["low_trips_flag"] if fewest else [])
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def hourly_citywide_demand(panel: DataFrame) -> DataFrame:
    return panel.groupBy("pickup_hour").agg(
        F.sum("trips").cast("long").alias("trips"),
        F.count(F.lit(1)).alias("active_zones"),
        F.count_if(F.col("low_trips_flag") == 1).alias("low_volume_zones"),
    )


def zone_active_hours(panel: DataFrame) -> DataFrame:
    return panel.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("active_hours"),
        F.count_if(F.col("low_trips_flag") == 1).alias("low_volume_hours"),
        F.min("pickup_hour").alias("first_hour"),
        F.max("pickup_hour").alias("last_hour"),
    )


def zone_monthly_volume(clean: DataFrame) -> DataFrame:
    """Clean trips per zone and month with the zone's share of that month."""
    per = clean.groupBy("PULocationID", month_start(F.col("pickup_datetime")).alias("month")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    month_total = per.groupBy("month").agg(F.sum("trips").alias("_month_trips"))
    return per.join(month_total, "month").select(
        "PULocationID", "month", "trips", (F.col("trips") / F.col("_month_trips")).alias("month_share")
    )


def zone_price_profile(clean: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Trips, mean and exact median fare per mile by zone and hour of day."""
    keys = ["PULocationID", "hour"]
    found = grouped_medians(clean, keys, "fare_per_mile", "median_fare_per_mile", "trips", price=F.col("fare_per_mile"))
    return found.select(*keys, "trips", (F.col("price") / F.col("trips")).alias("avg_fare_per_mile"), "median_fare_per_mile")


def payment_mix_by_zone(clean: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    cash = F.avg(F.when(F.col("payment_type") == cfg.cash_code, 1.0).otherwise(0.0))
    card = F.avg(F.when(F.col("payment_type") == cfg.card_code, 1.0).otherwise(0.0))
    return clean.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"), cash.alias("share_cash"), card.alias("share_card")
    ).withColumn("share_other", F.lit(1.0) - F.col("share_cash") - F.col("share_card"))
