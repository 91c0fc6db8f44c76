"""Elasticity scenarios, revenue curves and the maximin price factor.

Under constant elasticity ``e`` a price factor ``f`` scales demand by
``f ** e`` and revenue by ``f ** (1 + e)``. For each key (a tier and rush
segment, a zone, any grouping) the robust factor is the grid factor whose
worst revenue multiplier over the key's scenarios is largest. Ties within a
numerical tolerance go to the factor closest to 1, so the policy does not move
prices for nothing.

The grid is generated per scenario row with ``sequence`` and ``explode``: a
fixed number of points per row, no join. The choice per key folds over the
key's grid points in factor order, a bounded list of ``factor_points`` entries.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonefare.config import DEFAULT, StudyConfig


def grid_factor(idx: Column, cfg: StudyConfig = DEFAULT) -> Column:
    """Point ``idx`` of the factor grid: ``lo + i * ((hi - lo) / (n - 1))``, the last exactly ``hi``."""
    step = (cfg.factor_hi - cfg.factor_lo) / (cfg.factor_points - 1)
    return F.when(idx == cfg.factor_points - 1, F.lit(float(cfg.factor_hi))).otherwise(
        F.lit(float(cfg.factor_lo)) + idx.cast("double") * F.lit(step)
    )


def factor_grid(spark, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The grid as a table ``(factor_idx, factor)``."""
    idx = F.col("id").cast("int")
    return spark.range(cfg.factor_points).select(idx.alias("factor_idx"), grid_factor(idx, cfg).alias("factor"))


def scenario_curves(scenarios: DataFrame, keys: Sequence[str], cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Every scenario row times every grid factor, with its revenue multiplier."""
    idx = F.explode(F.sequence(F.lit(0), F.lit(cfg.factor_points - 1))).alias("factor_idx")
    expanded = scenarios.select(*keys, "eps_idx", "eps", idx)
    factor = grid_factor(F.col("factor_idx"), cfg)
    return expanded.select(
        *keys, "eps_idx", "eps", "factor_idx",
        factor.alias("factor"),
        F.pow(factor, F.lit(1.0) + F.col("eps")).alias("revenue_multiplier"),
    )


def worst_case_curve(curves: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Minimum revenue multiplier over scenarios per key and grid factor."""
    return curves.groupBy(*keys, "factor_idx").agg(
        F.first("factor").alias("factor"), F.min("revenue_multiplier").alias("worst_multiplier")
    )


def _fold_maximin(points: Column, cfg: StudyConfig) -> Column:
    """Scan grid points upwards; keep the best worst case, ties toward factor 1."""

    def step(best, x):
        close = F.abs(x["w"] - best["w"]) <= F.lit(cfg.tie_atol) + F.lit(cfg.tie_rtol) * F.abs(best["w"])
        nearer = F.abs(x["f"] - F.lit(1.0)) < F.abs(best["f"] - F.lit(1.0))
        return F.when((x["w"] > best["w"]) | (close & nearer), x).otherwise(best)

    rest = F.slice(points, 2, F.size(points))
    return F.aggregate(rest, F.element_at(points, 1), step)


def robust_factors(scenarios: DataFrame, keys: Sequence[str], cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per key: the elasticities as text, the robust factor and its worst multiplier.

    ``scenarios`` has ``keys``, ``eps_idx`` and ``eps`` (one elasticity per
    index, nulls already removed).
    """
    keys = list(keys)
    worst = worst_case_curve(scenario_curves(scenarios, keys, cfg), keys)
    points = worst.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("factor_idx").alias("i"), F.col("factor").alias("f"), F.col("worst_multiplier").alias("w")
        ))).alias("_pts")
    )
    chosen = points.select(*keys, _fold_maximin(F.col("_pts"), cfg).alias("_best"))
    eps_text = scenarios.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("eps_idx", "eps"))).alias("_eps"),
    ).select(
        *keys,
        F.size("_eps").cast("int").alias("n_scenarios"),
        F.array_join(F.transform("_eps", lambda s: s["eps"].cast("string")), ",").alias("eps_list"),
    )
    return eps_text.join(chosen, keys).select(
        *keys, "n_scenarios", "eps_list",
        F.col("_best.f").alias("factor_robust"),
        F.col("_best.w").alias("worst_case_multiplier"),
    )


def segment_scenarios(table: DataFrame) -> DataFrame:
    """Segment scenario rows, one elasticity per (tier, rush, index)."""
    return (
        table.select("zone_seg", F.col("rush_seg").cast("int").alias("rush_seg"),
                     F.col("eps_idx").cast("int").alias("eps_idx"), F.col("eps").cast("double").alias("eps"))
        .where(F.col("eps").isNotNull())
        .dropDuplicates(["zone_seg", "rush_seg", "eps_idx"])
    )


def zone_scenarios(table: DataFrame) -> DataFrame:
    """Zone scenario rows: repeated rows count once and null elasticities are dropped."""
    return (
        table.select(F.col("LocationID").cast("long").alias("LocationID"),
                     F.col("rush_seg").cast("int").alias("rush_seg"),
                     F.col("eps_idx").cast("int").alias("eps_idx"), F.col("eps").cast("double").alias("eps"))
        .where(F.col("eps").isNotNull() & ~F.isnan("eps"))
        .dropDuplicates(["LocationID", "rush_seg", "eps_idx"])
    )
