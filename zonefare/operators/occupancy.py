"""How busy taxis are: how long they stood free before a pickup, and how many are under way at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonefare.functions.columns import duration_minutes, hour_bucket
from zonefare.functions.quantiles import medians_of_counts

_SO_FAR = (Window.unboundedPreceding, Window.currentRow)


def taxi_idle_time(clean: DataFrame) -> DataFrame:
    """Per hour and pickup zone: trips, and the mean and median minutes since a taxi was last set down there.

    An as-of join: each pickup meets the latest drop-off in its zone until then, whatever its age. Pickups and drop-offs
    become one table of moments, counted before the shuffle. A zone is split by the hour: within an hour the latest drop-off
    is a running maximum, and what earlier hours leave behind is one value for each hour.
    """
    event = lambda zone, at, pickups, dropoff: F.struct(
        zone.cast("int").alias("PULocationID"), at.alias("at"), pickups.alias("pickups"), dropoff.alias("dropoff")
    )
    moments = clean.select(F.inline(F.array(
        event(F.col("PULocationID"), F.col("pickup_datetime"), F.lit(1), F.lit(None).cast("timestamp_ntz")),
        event(F.col("DOLocationID"), F.col("dropoff_datetime"), F.lit(0), F.col("dropoff_datetime")),
    ))).where("PULocationID is not null")
    moments = moments.groupBy("PULocationID", "at").agg(F.sum("pickups").alias("trips"), F.max("dropoff").alias("dropoff"))
    moments = moments.withColumn("pickup_hour", hour_bucket(F.col("at")))

    cell = ["PULocationID", "pickup_hour"]
    earlier = Window.partitionBy("PULocationID").orderBy("pickup_hour").rowsBetween(Window.unboundedPreceding, -1)
    left_over = moments.groupBy(*cell).agg(F.max("dropoff").alias("last")).select(*cell, F.max("last").over(earlier).alias("before"))
    running = F.max("dropoff").over(Window.partitionBy(*cell).orderBy("at").rangeBetween(*_SO_FAR))
    pickups = (
        moments.withColumn("running", running).where("trips > 0").join(left_over, cell)
        .withColumn("idle", duration_minutes(F.coalesce("running", "before"), F.col("at")))
    )
    matched = F.when(F.col("idle").isNotNull(), F.col("trips")).otherwise(0)
    counted = pickups.groupBy(*cell, "idle").agg(
        F.sum("trips").alias("trips"), F.sum(matched).alias("matched_trips"), F.sum(F.col("idle") * F.col("trips")).alias("minutes")
    )
    found = medians_of_counts(counted, cell, "idle", "median_idle_min", "trips", ["matched_trips", "minutes"])
    return found.select(
        "pickup_hour", "PULocationID", "trips", "matched_trips", (F.col("minutes") / F.col("matched_trips")).alias("avg_idle_min"), "median_idle_min"
    )


def trips_in_progress(clean: DataFrame) -> DataFrame:
    """Per clock hour with a trip under way: the most at one moment, when that was first, and the average.

    A sweep over the moments at which trips begin and end. Changes are summed by moment, then by hour; an hour starts from
    the sum of all earlier hours, so hours are swept apart from each other.
    """
    moments = clean.select(F.inline(F.array(
        F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("change")), F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change"))
    ))).groupBy("at").agg(F.sum("change").alias("change"))
    # Every hour from the first to the last begins with a moment of its own.
    one_hour = F.expr("interval '1' hour")
    span = moments.agg(F.min(hour_bucket(F.col("at"))).alias("first"), F.max(hour_bucket(F.col("at"))).alias("last")).where("first is not null")
    starts = span.select(F.explode(F.sequence("first", "last", one_hour)).alias("at"), F.lit(0).cast("long").alias("change"))
    moments = moments.unionByName(starts).groupBy("at").agg(F.sum("change").alias("change")).withColumn("hour_start", hour_bucket(F.col("at")))

    hours = moments.groupBy("hour_start").agg(F.sum("change").alias("change"))  # a row for each hour of the period
    before = F.sum("change").over(Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select("hour_start", F.coalesce(before, F.lit(0)).alias("before"))
    hour = Window.partitionBy("hour_start").orderBy("at")
    swept = moments.join(hours, "hour_start").select(
        "hour_start", "at", (F.col("before") + F.sum("change").over(hour)).alias("trips"),
        duration_minutes(F.col("at"), F.coalesce(F.lead("at").over(hour), F.col("hour_start") + one_hour)).alias("minutes"),
    )
    return swept.groupBy("hour_start").agg(
        F.max("trips").alias("peak_trips"), F.min_by("at", F.struct(-F.col("trips"), "at")).alias("peak_at"),
        (F.sum(F.col("trips") * F.col("minutes")) / 60).alias("avg_trips"),
    ).where("peak_trips > 0")
