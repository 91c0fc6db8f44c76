"""Pricing policy: per-cell recommendations, revenue, and roll-ups by zone and borough.

The segment policy has one row per tier and rush value (six by default), so it
is broadcast to the holdout cells. The factor of a cell depends only on its
segment, so the cell, zone and borough policies need no demand model; only the
revenue columns use the baseline predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonefare.config import DEFAULT, StudyConfig
from zonefare.operators.tiers import assign_segments

SEGMENT = ["zone_seg", "rush_seg"]


def apply_segment_policy(cells: DataFrame, policy: DataFrame) -> DataFrame:
    """Attach each cell's segment factor and worst multiplier; a missing segment is an error."""
    small = F.broadcast(policy.select(*SEGMENT, "factor_robust", "worst_case_multiplier"))
    joined = cells.join(small, SEGMENT, "left")
    missing = F.raise_error(F.concat(F.lit("no pricing policy for segment "), F.col("zone_seg"),
                                     F.lit("/"), F.col("rush_seg").cast("string")))
    return joined.withColumn(
        "factor_robust",
        F.when(F.col("factor_robust").isNull(), missing.cast("double")).otherwise(F.col("factor_robust")),
    )


def recommend_flag(cfg: StudyConfig = DEFAULT):
    return (
        (F.col("low_trips_flag") == 0)
        & (F.col("trips") >= cfg.min_recommend_trips)
        & (F.col("zone_seg") != "outer")
    ).cast("int")


def cell_recommendations(
    scoreable: DataFrame, tiers: DataFrame, policy: DataFrame, cfg: StudyConfig = DEFAULT
) -> DataFrame:
    """Tier, robust factor, worst-case uplift and recommendation of each holdout cell."""
    base = scoreable.select(
        "pickup_hour", "PULocationID", "trips", "low_trips_flag", "rush_hour",
        "avg_fare_per_mile", "avg_distance", "hour", "day_of_week", "is_weekend",
    )
    cells = apply_segment_policy(assign_segments(base, tiers), policy)
    return cells.select(
        "*",
        ((F.col("worst_case_multiplier") - 1.0) * 100.0).alias("worst_case_uplift_pct"),
        recommend_flag(cfg).alias("recommend_flag"),
    )


RECOMMENDATION_COLUMNS = [
    "pickup_hour", "PULocationID", "trips", "low_trips_flag", "rush_hour", "zone_seg",
    "rush_seg", "factor_robust", "worst_case_multiplier", "worst_case_uplift_pct", "recommend_flag",
]


def _weighted(value: str, weight: str, total) -> F.Column:
    return F.when(total > 0, F.sum(F.col(value) * F.col(weight)) / total)


def zone_policy(cells: DataFrame) -> DataFrame:
    """Trip-weighted factor and uplift over each zone's recommended cells, most trips first."""
    rec = cells.where(F.col("recommend_flag") == 1)
    total = F.sum("trips")
    return rec.groupBy("PULocationID").agg(
        _weighted("factor_robust", "trips", total).alias("factor_zone_weighted"),
        _weighted("worst_case_uplift_pct", "trips", total).alias("avg_worst_uplift_pct"),
        total.cast("long").alias("total_trips"),
        F.min("zone_seg").alias("zone_seg"),
    ).orderBy(F.desc("total_trips"), F.asc("PULocationID"))


def top_policy_zones(zones: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` zones with most recommended trips, ranked; ties by zone id."""
    order = [F.desc("total_trips"), F.asc("PULocationID")]
    top = zones.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *zones.columns)


def recommendation_coverage(cells: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    rec = F.count_if(F.col("recommend_flag") == 1)
    return cells.agg(
        n.alias("cells"), rec.alias("recommended_cells"),
        F.when(n > 0, rec * 100.0 / n).alias("coverage_pct"),
    )


def factor_distribution(cells: DataFrame) -> DataFrame:
    rec = cells.where(F.col("recommend_flag") == 1)
    counts = rec.groupBy("factor_robust").agg(F.count(F.lit(1)).alias("cells"))
    total = F.sum("cells").over(Window.partitionBy())
    return counts.select("factor_robust", "cells", (F.col("cells") / total).alias("share"))


def segment_cell_summary(cells: DataFrame) -> DataFrame:
    rec = F.col("recommend_flag") == 1
    return cells.groupBy(*SEGMENT).agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(rec).alias("recommended_cells"),
        F.sum("trips").cast("long").alias("trips"),
        F.coalesce(F.sum(F.when(rec, F.col("trips"))), F.lit(0)).cast("long").alias("recommended_trips"),
        F.first("factor_robust").alias("factor_robust"),
    )


def borough_policy(zones: DataFrame, taxi_zones: DataFrame) -> DataFrame:
    """Zone policy rolled up to boroughs; unknown zones fall in the null borough."""
    lookup = taxi_zones.select(F.col("LocationID").cast("int").alias("PULocationID"), "Borough")
    joined = zones.join(lookup, "PULocationID", "left")
    total = F.sum("total_trips")
    return joined.groupBy("Borough").agg(
        F.count(F.lit(1)).alias("zones"),
        total.cast("long").alias("total_trips"),
        _weighted("factor_zone_weighted", "total_trips", total).alias("factor_weighted"),
        _weighted("avg_worst_uplift_pct", "total_trips", total).alias("uplift_weighted"),
    )


def zone_scenario_policy(cells: DataFrame, zone_factors: DataFrame) -> DataFrame:
    """Zone policy with each zone's own scenarios, over cells that have them."""
    rec = cells.where(F.col("recommend_flag") == 1).select("PULocationID", "rush_seg", "trips")
    own = zone_factors.select(
        F.col("LocationID").cast("int").alias("PULocationID"), "rush_seg",
        F.col("factor_robust").alias("_f"), F.col("worst_case_multiplier").alias("_w"),
    )
    covered = rec.join(own, ["PULocationID", "rush_seg"], "inner").withColumn("_u", (F.col("_w") - 1.0) * 100.0)
    total = F.sum("trips")
    per_zone = covered.groupBy("PULocationID").agg(
        _weighted("_f", "trips", total).alias("factor_zone_weighted"),
        _weighted("_u", "trips", total).alias("avg_worst_uplift_pct"),
        total.cast("long").alias("total_trips"),
    )
    all_rec = rec.groupBy("PULocationID").agg(F.sum("trips").alias("_rec_trips"))
    return per_zone.join(all_rec, "PULocationID").select(
        "PULocationID", "factor_zone_weighted", "avg_worst_uplift_pct", "total_trips",
        F.when(F.col("_rec_trips") > 0, F.col("total_trips") / F.col("_rec_trips")).alias("covered_share"),
    )


def cell_revenue(cells: DataFrame, predictions: DataFrame) -> DataFrame:
    """Baseline and worst-case revenue of each cell under its robust factor."""
    joined = cells.join(predictions.select("pickup_hour", "PULocationID", "q_base_pred"), ["pickup_hour", "PULocationID"])
    baseline = F.col("avg_fare_per_mile") * F.col("avg_distance") * F.col("q_base_pred")
    worst = baseline * F.col("worst_case_multiplier")
    return joined.select(
        "*",
        baseline.alias("baseline_revenue"),
        (F.col("avg_fare_per_mile") * F.col("factor_robust")).alias("price_new"),
        worst.alias("worst_case_revenue_at_factor"),
        ((F.try_divide(worst, baseline) - 1.0) * 100.0).alias("worst_case_uplift_pct_rev"),
    )


GRANULAR_COLUMNS = [
    "pickup_hour", "PULocationID", "trips", "avg_fare_per_mile", "avg_distance", "low_trips_flag",
    "hour", "day_of_week", "rush_hour", "is_weekend", "zone_seg", "q_base_pred", "baseline_revenue",
    "factor_robust", "price_new", "worst_case_revenue_at_factor", "worst_case_uplift_pct", "recommend_flag",
]


def granular_policy(revenue: DataFrame) -> DataFrame:
    """The cell policy in its published layout; unrecommended cells stay."""
    return revenue.select(*GRANULAR_COLUMNS)


def total_uplift(revenue: DataFrame) -> DataFrame:
    """Revenue-weighted worst-case uplift over recommended cells."""
    rec = revenue.where(F.col("recommend_flag") == 1)
    base = F.sum("baseline_revenue")
    worst = F.sum("worst_case_revenue_at_factor")
    return rec.agg(
        F.count(F.lit(1)).alias("recommended_cells"),
        base.alias("total_baseline"),
        worst.alias("total_worst"),
    ).select(
        "recommended_cells", "total_baseline", "total_worst",
        F.when(F.col("total_baseline") != 0, (F.col("total_worst") / F.col("total_baseline") - 1.0) * 100.0).alias("uplift_pct"),
    )
