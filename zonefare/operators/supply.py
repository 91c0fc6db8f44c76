"""Taxis that arrive in and leave each zone, hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonefare.functions.columns import hour_bucket


def zone_hour_supply_balance(clean: DataFrame) -> DataFrame:
    """Pickups, drop-offs and the running difference per hour and zone.

    Every trip leaves its pickup zone and, if the drop-off zone is known, arrives there. Both
    events come from one scan and are counted before the shuffle. The running balance starts from
    no taxis, so only its changes matter; it orders the hours of one zone, not its trips.
    """
    event = lambda hour, zone, pickup: F.struct(
        hour.alias("hour_start"), zone.cast("int").alias("LocationID"), F.lit(pickup).alias("is_pickup")
    )
    events = clean.select(F.inline(F.array(
        event(F.col("pickup_hour"), F.col("PULocationID"), True),
        event(hour_bucket(F.col("dropoff_datetime")), F.col("DOLocationID"), False),
    ))).where("LocationID is not null")
    counts = events.groupBy("hour_start", "LocationID").agg(
        F.count_if("is_pickup").alias("pickups"), F.count_if(~F.col("is_pickup")).alias("dropoffs")
    )
    so_far = Window.partitionBy("LocationID").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("net_arrivals", F.col("dropoffs") - F.col("pickups")).withColumn(
        "balance", F.sum("net_arrivals").over(so_far)
    )
