"""Zone tiers: rank pickup zones by training demand, then cut into core, mid and outer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonefare.config import DEFAULT, StudyConfig


def zone_volume(cells: DataFrame, name: str = "total_trips") -> DataFrame:
    """Sum of trips per pickup zone."""
    return cells.groupBy("PULocationID").agg(F.sum("trips").cast("long").alias(name))


def rank_zones(volume: DataFrame, volume_col: str = "training_trips") -> DataFrame:
    """Unique ranks 1..n by descending volume, ties by ascending zone.

    The input has one row per zone (a few hundred in a city), so the global
    ordering window runs on that small table only.
    """
    w = Window.orderBy(F.desc(volume_col), F.asc("PULocationID"))
    return volume.withColumn("zone_rank", F.row_number().over(w))


def segment_of(rank_col, cfg: StudyConfig = DEFAULT):
    return (
        F.when(rank_col <= cfg.top_core, F.lit("core"))
        .when(rank_col <= cfg.top_mid, F.lit("mid"))
        .otherwise(F.lit("outer"))
    )


def zone_tiers(train: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """One row per zone with training cells: volume, rank and tier."""
    ranked = rank_zones(zone_volume(train, "training_trips"))
    return ranked.select("PULocationID", "training_trips", "zone_rank", segment_of(F.col("zone_rank"), cfg).alias("zone_seg"))


def assign_segments(cells: DataFrame, tiers: DataFrame) -> DataFrame:
    """``zone_seg`` from the zone's tier ('outer' if unranked) and ``rush_seg``."""
    return cells.join(tiers.select("PULocationID", F.col("zone_seg").alias("_tier")), "PULocationID", "left").select(
        *cells.columns,
        F.coalesce(F.col("_tier"), F.lit("outer")).alias("zone_seg"),
        F.col("rush_hour").cast("int").alias("rush_seg"),
    )
