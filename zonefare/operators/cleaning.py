"""From raw trips to clean trips: validity rules, features and the price trim.

The rules, in order:

1. time window: ``window_start <= pickup < window_end`` (dropoff is unbounded);
2. base rules: fare, total and distance positive, duration within
   ``[min_duration_min, max_duration_min]`` minutes, pickup zone known;
3. minimum distance: ``trip_distance >= min_distance``;
4. price trim: fare per mile within the exact global ``[P1, P99]`` of the trips
   that pass 1-3.

Null (and NaN, which ingest turns into null) fails every test. Rules 1-3 are
row-level and fuse into one filter that Catalyst pushes into the Parquet scan
where it can. The trim needs a global statistic and so is a barrier: one job
computes the two bounds, which are then applied as literal predicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonefare.config import DEFAULT, StudyConfig
from zonefare.functions.columns import duration_minutes, hour_bucket
from zonefare.functions.quantiles import exact_quantiles
from zonefare.sources.trips import TRIP_COLUMN_NAMES

CALENDAR_COLUMNS = ["pickup_hour", "hour", "day_of_week", "is_weekend", "rush_hour"]


def in_time_window(cfg: StudyConfig = DEFAULT) -> Column:
    pickup = F.col("tpep_pickup_datetime")
    return (pickup >= F.lit(cfg.window_start).cast("timestamp_ntz")) & (
        pickup < F.lit(cfg.window_end).cast("timestamp_ntz")
    )


def passes_base_rules(cfg: StudyConfig = DEFAULT) -> Column:
    """Time window plus positive money and distance, plausible duration, known zone."""
    duration = duration_minutes(F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"))
    return (
        in_time_window(cfg)
        & (F.col("fare_amount") > 0)
        & (F.col("total_amount") > 0)
        & (F.col("trip_distance") > 0)
        & (duration >= F.lit(cfg.min_duration_min))
        & (duration <= F.lit(cfg.max_duration_min))
        & F.col("PULocationID").isNotNull()
    )


def passes_min_distance(cfg: StudyConfig = DEFAULT) -> Column:
    return F.col("trip_distance") >= F.lit(cfg.min_distance)


def is_valid_trip(cfg: StudyConfig = DEFAULT) -> Column:
    """Row-level rules 1-3, as a filter predicate (a null result drops the row).

    Kept as a plain conjunction so the time window and the zone test reach the
    Parquet scan as pushed filters.
    """
    return passes_base_rules(cfg) & passes_min_distance(cfg)


def add_duration(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "trip_duration_min",
        duration_minutes(F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")),
    )


def add_unit_price(df: DataFrame) -> DataFrame:
    return df.withColumn("fare_per_mile", F.try_divide(F.col("fare_amount"), F.col("trip_distance")))


def add_calendar_features(
    df: DataFrame, cfg: StudyConfig = DEFAULT, ts: str = "tpep_pickup_datetime", bucket: bool = True
) -> DataFrame:
    """Hour of day, weekday (Monday 0) and weekend and rush flags, after the hour ``bucket`` unless ``df`` has it."""
    t = F.col(ts)
    hour = F.hour(t)
    weekday = F.weekday(t)
    return df.select(
        "*",
        *([hour_bucket(t).alias("pickup_hour")] if bucket else []),
        hour.alias("hour"),
        weekday.alias("day_of_week"),
        weekday.isin(*cfg.weekend_days).cast("int").alias("is_weekend"),
        hour.isin(*cfg.rush_hours).cast("int").alias("rush_hour"),
    )


def valid_trips(raw: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Trips passing rules 1-3, with ``trip_duration_min`` and ``fare_per_mile``."""
    return add_unit_price(add_duration(raw.where(is_valid_trip(cfg))))


def trim_bounds(valid: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """One row: exact ``p01`` and ``p99`` of fare per mile and the count ``n``."""
    return exact_quantiles(
        valid,
        "fare_per_mile",
        [cfg.trim_low, cfg.trim_high],
        ["p01", "p99"],
        count_name="n",
    )


def collect_bounds(bounds: DataFrame) -> tuple[float | None, float | None, int]:
    """The two trim bounds and the valid count as driver scalars (one row)."""
    row = bounds.first()
    return row["p01"], row["p99"], int(row["n"] or 0)


def within_bounds(lower: float | None, upper: float | None) -> Column:
    if lower is None or upper is None:
        return F.lit(False)
    fpm = F.col("fare_per_mile")
    return (fpm >= F.lit(float(lower))) & (fpm <= F.lit(float(upper)))


def clean_trips_from_valid(
    valid: DataFrame, lower: float | None, upper: float | None, cfg: StudyConfig = DEFAULT
) -> DataFrame:
    """Apply the trim and derive the calendar columns, in the clean-table layout.

    Columns: the declared trip columns, ``pickup_datetime``, ``dropoff_datetime``,
    ``trip_duration_min``, the calendar columns, ``fare_per_mile`` and
    ``source_table``.
    """
    trimmed = valid.where(within_bounds(lower, upper))
    with_cal = add_calendar_features(trimmed, cfg)
    return with_cal.select(
        *TRIP_COLUMN_NAMES,
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
        "trip_duration_min",
        *CALENDAR_COLUMNS,
        "fare_per_mile",
        "source_table",
    )


def rejected_trips(
    raw: DataFrame, lower: float | None, upper: float | None, cfg: StudyConfig = DEFAULT
) -> DataFrame:
    """Raw trips that cleaning drops, with ``failed_rules``: every rule a trip fails, joined by commas.

    A null value fails its rule. ``price`` stands alone, for trips that pass all other
    rules but lie outside the trim bounds. With the clean trips these are all raw trips.
    """
    minutes = duration_minutes(F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"))
    rules = {
        "time_window": in_time_window(cfg),
        "fare": F.col("fare_amount") > 0,
        "total": F.col("total_amount") > 0,
        "distance": passes_min_distance(cfg),
        "duration": minutes.between(cfg.min_duration_min, cfg.max_duration_min),
        "zone": F.col("PULocationID").isNotNull(),
    }
    failed = F.concat_ws(",", *[F.when(~F.coalesce(ok, F.lit(False)), name) for name, ok in rules.items()])
    priced = add_unit_price(raw.withColumn("failed_rules", failed))
    outside = ~F.coalesce(within_bounds(lower, upper), F.lit(False))
    named = F.when((F.col("failed_rules") == "") & outside, "price").otherwise(F.col("failed_rules"))
    return priced.withColumn("failed_rules", named).where("failed_rules <> ''").drop("fare_per_mile")


def clean_trips(raw: DataFrame, cfg: StudyConfig = DEFAULT) -> tuple[DataFrame, tuple]:
    """Clean trips of ``raw`` and the ``(p01, p99, n_valid)`` they were trimmed with."""
    valid = valid_trips(raw, cfg)
    lower, upper, n = collect_bounds(trim_bounds(valid, cfg))
    return clean_trips_from_valid(valid, lower, upper, cfg), (lower, upper, n)


QUALITY_METRICS = ["rows_original", "rows_after_base_rules", "rows_after_min_dist", "rows_after_fpmile_clip"]


def quality_funnel(raw: DataFrame, lower: float | None, upper: float | None, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Row counts after each cleaning stage, in one pass over the raw trips."""
    base = F.coalesce(passes_base_rules(cfg), F.lit(False))
    dist = base & F.coalesce(passes_min_distance(cfg), F.lit(False))
    fpm = F.try_divide(F.col("fare_amount"), F.col("trip_distance"))
    if lower is None or upper is None:
        trimmed = F.lit(False)
    else:
        trimmed = dist & F.coalesce((fpm >= F.lit(float(lower))) & (fpm <= F.lit(float(upper))), F.lit(False))
    counts = raw.agg(
        F.count(F.lit(1)).alias(QUALITY_METRICS[0]),
        F.count_if(base).alias(QUALITY_METRICS[1]),
        F.count_if(dist).alias(QUALITY_METRICS[2]),
        F.count_if(trimmed).alias(QUALITY_METRICS[3]),
    )
    return counts.unpivot([], QUALITY_METRICS, "metric", "value").select(
        "metric", F.col("value").cast("long").alias("value")
    )


def stage_counts(raw: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The three row-level stage counts (no trim), as metric rows."""
    base = F.coalesce(passes_base_rules(cfg), F.lit(False))
    dist = base & F.coalesce(passes_min_distance(cfg), F.lit(False))
    counts = raw.agg(
        F.count(F.lit(1)).alias(QUALITY_METRICS[0]),
        F.count_if(base).alias(QUALITY_METRICS[1]),
        F.count_if(dist).alias(QUALITY_METRICS[2]),
    )
    return counts.unpivot([], QUALITY_METRICS[:3], "metric", "value").select(
        "metric", F.col("value").cast("long").alias("value")
    )


def late_rows_by_file(raw: DataFrame, file_months: dict) -> DataFrame:
    """Rows whose pickup month differs from their file's month, per file and month."""
    mapping = F.create_map(*[x for name, month in file_months.items() for x in (F.lit(name), F.lit(month))])
    pickup_month = F.make_date(
        F.year("tpep_pickup_datetime"), F.month("tpep_pickup_datetime"), F.lit(1)
    )
    months_in_study = [m for m in file_months.values()]
    return (
        raw.select("source_table", pickup_month.alias("pickup_month"), mapping[F.col("source_table")].alias("_own"))
        .where(F.col("pickup_month") != F.col("_own"))
        .groupBy("source_table", "pickup_month")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("in_window", F.col("pickup_month").isin(*months_in_study))
    )


def repeated_rows(stored: DataFrame, source_table: str) -> DataFrame:
    """Rows, distinct rows and exact repeats of one stored file (all its columns).

    Grouping treats null as equal to null and NaN as equal to NaN. The
    duplicate count is partially aggregated before the shuffle, so a row
    repeated many times costs no more than one.
    """
    per_row = stored.groupBy(*[F.col(f"`{c}`") for c in stored.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    ).select(
        F.lit(source_table).alias("source_table"),
        F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
        "distinct_rows",
        (F.coalesce("rows", F.lit(0).cast("long")) - F.col("distinct_rows")).alias("repeated_rows"),
    )
