"""How well demand models and the pricing policy do on later cells."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonefare.config import DEFAULT, StudyConfig
from zonefare.operators.features import ZONE_HOUR
from zonefare.operators.panel import PANEL_KEY
from zonefare.operators.policy import apply_segment_policy
from zonefare.operators.tiers import assign_segments


def zone_hour_policy(
    train: DataFrame, tiers: DataFrame, segment_policy: DataFrame, start: datetime, end: datetime, cfg: StudyConfig = DEFAULT
) -> DataFrame:
    """One robust factor per zone and hour of day, from the training cells between two dates.

    Covers the zone-hours with a cell busy enough for a recommendation, outside the outer tier.
    """
    busy = train.where(
        (F.col("pickup_hour") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("pickup_hour") < F.lit(end).cast("timestamp_ntz"))
        & (F.col("trips") >= cfg.min_recommend_trips)
    )
    cells = busy.select(*ZONE_HOUR, "rush_hour").distinct()
    return apply_segment_policy(assign_segments(cells, tiers).where("zone_seg <> 'outer'"), segment_policy)


def policy_backtest(holdout: DataFrame, policy: DataFrame, revenue: DataFrame) -> DataFrame:
    """Worst-case uplift of a known policy on the cells that came after it, beside the estimate.

    ``policy`` is that of ``zone_hour_policy``; ``revenue`` has the estimated revenue of cells with
    recommendations. One row per zone with later cells, and one for all zones, whose id is null.
    """
    known = policy.select(*ZONE_HOUR, F.col("worst_case_multiplier").alias("_w"))
    estimated = revenue.where("recommend_flag = 1").select(
        *PANEL_KEY, F.col("baseline_revenue").alias("_b"), (F.col("worst_case_multiplier") - 1).alias("_gain")
    )
    cells = holdout.join(known, ZONE_HOUR, "left").join(estimated, PANEL_KEY, "left").select(
        "PULocationID", "_w", "_b", "_gain",
        F.when(F.col("_w").isNotNull(), F.col("avg_fare_per_mile") * F.col("avg_distance") * F.col("trips")).alias("_r"),
    )
    percent = lambda gain, base: F.try_divide(F.lit(100.0) * F.sum(gain), F.sum(base))
    figures = [
        F.count("_w").alias("scored_cells"),
        F.coalesce(F.sum("_r"), F.lit(0.0)).alias("revenue"),
        percent(F.col("_r") * (F.col("_w") - 1), F.col("_r")).alias("backtest_uplift_pct"),
        F.count("_gain").alias("recommended_cells"),
        percent(F.col("_b") * F.col("_gain"), F.col("_b")).alias("estimated_uplift_pct"),
    ]
    total = cells.agg(*figures)
    return cells.groupBy("PULocationID").agg(*figures).unionByName(
        total.select(F.lit(None).cast("int").alias("PULocationID"), "*")
    )


def prediction_errors(cells: DataFrame, models: dict[str, str]) -> DataFrame:
    """Errors of several predictions of ``trips`` on the same cells, one row per model.

    ``models`` maps a model's name to the column that holds its prediction.
    """
    n = F.count(F.lit(1))
    figures = []
    for name, column in models.items():
        error = F.col(column) - F.col("trips")
        figures.append(F.struct(
            F.lit(name).alias("model"), n.alias("cells"), F.avg(F.abs(error)).alias("MAE"),
            F.sqrt(F.avg(error * error)).alias("RMSE"), F.avg(error).alias("bias"),
        ))
    return cells.agg(F.array(*figures).alias("figures")).select(F.inline("figures"))
