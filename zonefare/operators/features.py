"""Panel cells prepared for demand models: speed filter, logs, time split, price deviation.

``log_price_zh`` is a cell's log price minus the mean log price of the training
cells of its zone and hour of day, so the models see price variation within a
zone-hour, not between zones. The means table has one row per zone and hour;
joining it back is a small-side join that adaptive execution broadcasts once
its size is measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonefare.config import DEFAULT, StudyConfig
from zonefare.functions.columns import floored_log
from zonefare.operators.panel import PANEL_COLUMNS

ZONE_HOUR = ["PULocationID", "hour"]

FEATURE_COLUMNS = PANEL_COLUMNS + [
    "log_price", "avg_speed_mph", "log_distance", "log_duration", "log_speed",
    "log_price_zh", "zone_hour", "split",
]


def speed_mph(panel: DataFrame):
    return F.try_divide(F.col("avg_distance"), F.col("avg_duration_min") / F.lit(60.0))


def passes_speed(cfg: StudyConfig = DEFAULT):
    s = F.col("avg_speed_mph")
    return F.coalesce((s > F.lit(cfg.speed_low)) & (s < F.lit(cfg.speed_high)), F.lit(False))


def split_label(cfg: StudyConfig = DEFAULT, min_train_trips: int | None = None):
    """'train', 'holdout' or null (excluded low-volume cells before the cutoff)."""
    min_trips = cfg.min_train_trips if min_train_trips is None else min_train_trips
    cutoff = F.lit(cfg.train_cutoff).cast("timestamp_ntz")
    return (
        F.when(F.col("pickup_hour") >= cutoff, F.lit("holdout"))
        .when(F.col("trips") >= min_trips, F.lit("train"))
    )


def add_log_features(panel: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return panel.select(
        "*",
        F.log(F.col("avg_fare_per_mile")).alias("log_price"),
    ).withColumn("avg_speed_mph", speed_mph(panel)).select(
        *PANEL_COLUMNS, "log_price", "avg_speed_mph",
        floored_log(F.col("avg_distance"), cfg.log_floor).alias("log_distance"),
        floored_log(F.col("avg_duration_min"), cfg.log_floor).alias("log_duration"),
        floored_log(F.col("avg_speed_mph"), cfg.log_floor).alias("log_speed"),
    )


def zone_hour_key():
    return F.concat_ws("_", F.col("PULocationID").cast("string"), F.col("hour").cast("string"))


def zone_hour_price_means(features: DataFrame) -> DataFrame:
    """Unweighted mean training log price per zone and hour of day."""
    return (
        features.where(F.col("split") == "train")
        .groupBy(*ZONE_HOUR)
        .agg(F.avg("log_price").alias("mean_log_price"), F.count(F.lit(1)).alias("train_cells"))
    )


def model_input_features(
    panel: DataFrame, cfg: StudyConfig = DEFAULT, min_train_trips: int | None = None
) -> DataFrame:
    """Speed-filtered train and holdout cells with all model features."""
    logged = add_log_features(panel, cfg).where(passes_speed(cfg))
    split = logged.withColumn("split", split_label(cfg, min_train_trips)).where(F.col("split").isNotNull())
    means = (
        split.where(F.col("split") == "train")
        .groupBy(*ZONE_HOUR)
        .agg(F.avg("log_price").alias("_mean_log_price"))
    )
    out = split.join(means, ZONE_HOUR, "left").select(
        "*",
        F.coalesce(F.col("log_price") - F.col("_mean_log_price"), F.lit(0.0)).alias("log_price_zh"),
        zone_hour_key().alias("zone_hour"),
    )
    return out.select(*FEATURE_COLUMNS)


def split_summary(panel: DataFrame, cfg: StudyConfig = DEFAULT, min_train_trips: int | None = None) -> DataFrame:
    """Cells and trips that fail the speed filter, train, are held out, or are excluded."""
    logged = panel.withColumn("avg_speed_mph", speed_mph(panel))
    label = (
        F.when(~passes_speed(cfg), F.lit("speed_dropped"))
        .otherwise(F.coalesce(split_label(cfg, min_train_trips), F.lit("excluded")))
    )
    counts = logged.groupBy(label.alias("split")).agg(
        F.count(F.lit(1)).alias("cells"), F.sum("trips").cast("long").alias("trips")
    )
    labels = panel.sparkSession.createDataFrame(
        [("speed_dropped",), ("train",), ("holdout",), ("excluded",)], "split string"
    )
    return labels.join(counts, "split", "left").select(
        "split",
        F.coalesce("cells", F.lit(0).cast("long")).alias("cells"),
        F.coalesce("trips", F.lit(0).cast("long")).alias("trips"),
    )


def train_rows(features: DataFrame) -> DataFrame:
    return features.where(F.col("split") == "train")


def holdout_rows(features: DataFrame) -> DataFrame:
    return features.where(F.col("split") == "holdout")


def keep_seen_zones(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Holdout cells whose zone occurs in training (a semi-join on the zone)."""
    return holdout.join(train.select("PULocationID").distinct(), "PULocationID", "left_semi")


def keep_seen_zone_hours(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Holdout cells whose zone-hour occurs in training."""
    return holdout.join(train.select("zone_hour").distinct(), "zone_hour", "left_semi")


def scoreable_holdout(features: DataFrame) -> DataFrame:
    return keep_seen_zone_hours(holdout_rows(features), train_rows(features))


def unseen_holdout_counts(features: DataFrame) -> DataFrame:
    """Holdout cells with a seen or unseen zone, and a seen or unseen zone-hour."""
    train = train_rows(features)
    zones = train.select("PULocationID").distinct().withColumn("_zone_seen", F.lit(1))
    zone_hours = train.select("zone_hour").distinct().withColumn("_zh_seen", F.lit(1))
    flagged = (
        holdout_rows(features)
        .join(zones, "PULocationID", "left")
        .join(zone_hours, "zone_hour", "left")
    )
    return flagged.agg(
        F.count(F.lit(1)).alias("holdout_cells"),
        F.count("_zone_seen").alias("seen_zone_cells"),
        F.count_if(F.col("_zone_seen").isNull()).alias("unseen_zone_cells"),
        F.count("_zh_seen").alias("seen_zone_hour_cells"),
        F.count_if(F.col("_zh_seen").isNull()).alias("unseen_zone_hour_cells"),
    )
