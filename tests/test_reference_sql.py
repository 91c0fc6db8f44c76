"""Every query that plain SQL can state matches its DuckDB reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from zonefare.plans import queries as q
from zonefare.plans import reference_sql as sql

CASES = [
    ("read_monthly_trips", sql.MONTHLY_TRIPS_SQL),
    ("late_rows_by_file", sql.LATE_ROWS_SQL),
    ("repeated_raw_rows", sql.REPEATED_RAW_ROWS_SQL),
    ("valid_trips_before_trim", sql.VALID_TRIPS_SQL),
    ("fare_per_mile_trim_bounds", sql.TRIM_BOUNDS_SQL),
    ("quality_funnel", sql.QUALITY_FUNNEL_SQL),
    ("build_clean_trips", sql.CLEAN_TRIPS_SQL),
    ("zone_monthly_volume", sql.ZONE_MONTHLY_VOLUME_SQL),
    ("zone_price_profile", sql.ZONE_PRICE_PROFILE_SQL),
    ("payment_mix_by_zone", sql.PAYMENT_MIX_SQL),
    ("build_hourly_zone_panel", sql.PANEL_SQL),
    ("panel_extent", sql.PANEL_EXTENT_SQL),
    ("describe_panel_trips", sql.DESCRIBE_PANEL_TRIPS_SQL),
    ("avg_price_histogram", sql.AVG_PRICE_HISTOGRAM_SQL),
    ("trips_histogram", sql.TRIPS_HISTOGRAM_SQL),
    ("weekday_hour_heatmap", sql.WEEKDAY_HOUR_HEATMAP_SQL),
    ("zone_volume", sql.ZONE_VOLUME_SQL),
    ("top_zones", sql.TOP_ZONES_SQL),
    ("busiest_cells", sql.BUSIEST_CELLS_SQL),
    ("quietest_cells", sql.QUIETEST_CELLS_SQL),
    ("hourly_citywide_demand", sql.HOURLY_CITYWIDE_DEMAND_SQL),
    ("zone_active_hours", sql.ZONE_ACTIVE_HOURS_SQL),
    ("model_input_features", sql.MODEL_INPUT_FEATURES_SQL),
    ("split_summary", sql.SPLIT_SUMMARY_SQL),
    ("zone_hour_price_means", sql.ZONE_HOUR_PRICE_MEANS_SQL),
    ("unseen_holdout_counts", sql.UNSEEN_HOLDOUT_COUNTS_SQL),
    ("zone_tiers", sql.ZONE_TIERS_SQL),
    ("scenario_revenue_curves", sql.SCENARIO_CURVES_SQL),
    ("segment_worst_case_curve", sql.SEGMENT_WORST_CURVE_SQL),
    ("segment_robust_factors", sql.SEGMENT_ROBUST_FACTORS_SQL),
    ("zone_robust_factors", sql.ZONE_ROBUST_FACTORS_SQL),
    ("cell_recommendations", sql.CELL_RECOMMENDATIONS_SQL),
    ("zone_pricing_policy", sql.ZONE_POLICY_SQL),
    ("top_policy_zones", sql.TOP_POLICY_ZONES_SQL),
    ("recommendation_coverage", sql.RECOMMENDATION_COVERAGE_SQL),
    ("factor_distribution", sql.FACTOR_DISTRIBUTION_SQL),
    ("segment_cell_summary", sql.SEGMENT_CELL_SUMMARY_SQL),
    ("borough_pricing_summary", sql.BOROUGH_POLICY_SQL),
    ("zone_scenario_policy", sql.ZONE_SCENARIO_POLICY_SQL),
    ("stream_valid_trips", sql.VALID_TRIPS_SQL),
    ("stream_zone_hour_counts", sql.ZONE_HOUR_COUNTS_SQL),
    ("stream_quality_funnel", sql.STREAM_QUALITY_FUNNEL_SQL),
    ("stream_hourly_zone_panel", sql.PANEL_SQL),
    ("ingest_month_incremental", sql.CLEAN_TRIPS_WITH_SOURCE_SQL),
    ("upsert_panel_with_late_rows", sql.PANEL_SQL),
    ("resume_pricing_run", sql.RESUME_RUN_SQL),
    ("taxi_idle_time", sql.TAXI_IDLE_TIME_SQL),
    ("trips_in_progress", sql.TRIPS_IN_PROGRESS_SQL),
    ("surge_spells", sql.SURGE_SPELLS_SQL),
    ("live_zone_forecast", sql.LIVE_ZONE_FORECAST_SQL),
]


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, small_dir, name, reference):
    assert_same_rows(getattr(q, name)(spark, small_dir), reference, small_dir)


# At the larger scale holdout cells reach the recommendation threshold, so the
# policy tables are not empty there.
POLICY_CASES = [
    ("cell_recommendations", sql.CELL_RECOMMENDATIONS_SQL),
    ("zone_pricing_policy", sql.ZONE_POLICY_SQL),
    ("borough_pricing_summary", sql.BOROUGH_POLICY_SQL),
    ("zone_scenario_policy", sql.ZONE_SCENARIO_POLICY_SQL),
    ("factor_distribution", sql.FACTOR_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("name,reference", POLICY_CASES, ids=[c[0] for c in POLICY_CASES])
def test_policy_matches_reference_sql_at_scale(spark, medium_dir, name, reference):
    result = getattr(q, name)(spark, medium_dir)
    assert_same_rows(result, reference, medium_dir)
