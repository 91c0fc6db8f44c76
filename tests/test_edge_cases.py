"""Rules of each operator on small rows built here, including odd ones.

All trips, cells and scenarios in this file are made up for the tests.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonefare.config import DEFAULT
from zonefare.functions.quantiles import exact_quantiles
from zonefare.operators import cleaning, features, panel, policy, profiling, scenarios, tiers
from zonefare.sources.trips import TRIP_COLUMNS

SCHEMA = ", ".join(f"{n} {t}" for n, t in TRIP_COLUMNS) + ", source_table string"


def trip(pickup, minutes=10.0, zone=1, distance=2.0, fare=10.0, total=None, payment=1):
    start = pickup if isinstance(pickup, datetime) else datetime.fromisoformat(pickup)
    end = start + timedelta(seconds=minutes * 60)
    if total is None:
        total = fare + 1.0 if fare is not None else 1.0
    return (start, end, zone, 2, distance, fare, total, payment,
            1, 1, 0.0, 0.0, 0.0, 0.0, "t")


def trips_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_time_window_keeps_start_and_drops_end(spark):
    df = trips_df(spark, [trip("2023-01-01 00:00:00"), trip("2023-04-01 00:00:00"), trip("2022-12-31 23:59:59")])
    kept = cleaning.valid_trips(df).collect()
    assert [r.tpep_pickup_datetime for r in kept] == [datetime(2023, 1, 1)]


def test_duration_bounds_are_inclusive(spark):
    rows = [trip("2023-01-02 10:00:00", m) for m in (59.5 / 60, 1.0, 180.0, 180.0 + 1 / 60)]
    kept = sorted(r.trip_duration_min for r in cleaning.valid_trips(trips_df(spark, rows)).collect())
    assert kept == [1.0, 180.0]


def test_invalid_money_and_zone_are_dropped(spark):
    rows = [
        trip("2023-01-02 10:00:00", fare=0.0),
        trip("2023-01-02 10:00:00", fare=-5.0),
        trip("2023-01-02 10:00:00", fare=None),
        trip("2023-01-02 10:00:00", fare=float("nan")),
        trip("2023-01-02 10:00:00", zone=None),
        trip("2023-01-02 10:00:00", total=0.0),
        trip("2023-01-02 10:00:00"),
    ]
    df = trips_df(spark, rows).withColumn("fare_amount", F.nanvl("fare_amount", F.lit(None).cast("double")))
    assert cleaning.valid_trips(df).count() == 1


def test_nan_passes_no_rule(spark):
    # NaN compares greater than any number in Spark, so ingest must make it null.
    from zonefare.sources.trips import conform_trips

    raw = spark.createDataFrame(
        [(datetime(2023, 1, 2, 10), datetime(2023, 1, 2, 10, 10), 1, float("nan"), 10.0, 11.0)],
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID long, "
        "trip_distance double, fare_amount double, total_amount double",
    )
    conformed = conform_trips(raw, "t")
    assert conformed.first().trip_distance is None
    assert cleaning.valid_trips(conformed).count() == 0


def test_minimum_distance(spark):
    rows = [trip("2023-01-02 10:00:00", distance=0.49), trip("2023-01-02 10:00:00", distance=0.5)]
    assert [r.trip_distance for r in cleaning.valid_trips(trips_df(spark, rows)).collect()] == [0.5]


def test_calendar_features_sunday_rush_edge(spark):
    rows = [trip("2023-01-01 09:59:00"), trip("2023-01-01 10:00:00")]
    out = cleaning.add_calendar_features(trips_df(spark, rows)).orderBy("tpep_pickup_datetime").collect()
    assert [(r.day_of_week, r.is_weekend, r.rush_hour, r.hour) for r in out] == [(6, 1, 1, 9), (6, 1, 0, 10)]


def test_hour_bucket_ignores_daylight_saving_gap(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = trips_df(spark, [trip("2023-03-12 02:30:00")])
        row = cleaning.add_calendar_features(df).first()
        assert row.pickup_hour == datetime(2023, 3, 12, 2, 0) and row.hour == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_trim_bounds_examples(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 102)], "fare_per_mile double")
    b = cleaning.trim_bounds(df).first()
    assert (b.p01, b.p99, b.n) == (2.0, 100.0, 101)
    two = spark.createDataFrame([(7.0,), (9.0,)], "fare_per_mile double")
    lo, hi, n = cleaning.collect_bounds(cleaning.trim_bounds(two))
    assert math.isclose(lo, 7.02) and math.isclose(hi, 8.98) and n == 2
    assert two.where(cleaning.within_bounds(lo, hi)).count() == 0


def test_exact_quantiles_match_numpy(spark):
    # Long runs of ties, ranks at the edge of a run, one group with most rows, signs, zero and neighbouring doubles.
    groups = {
        1: [1.0] * 1000 + [2.0] * 1000,
        2: [float(i % 97) + (i % 7) / 10.0 for i in range(6000)],
        3: [-5.5, -1e-300, 0.0, 1e-300, 3e200],
        4: [1.0 + i * 2.0**-52 for i in range(50)] + [-(1.0 + i * 2.0**-40) for i in range(50)],
        5: [7.25],
    }
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs] + [(1, None), (6, None)], "g int, v double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.99, 1.0]
    names = [f"q{i}" for i in range(len(probs))]
    found = {r.g: r for r in exact_quantiles(df, "v", probs, names, keys=["g"], count_name="n").collect()}
    assert found.keys() == groups.keys()
    for g, vs in groups.items():
        assert found[g].n == len(vs)
        assert [found[g][n] for n in names] == pytest.approx(np.quantile(vs, probs).tolist(), rel=1e-15, abs=0)
    whole = exact_quantiles(df, "v", probs, names).first()
    assert [whole[n] for n in names] == pytest.approx(np.quantile(sum(groups.values(), []), probs).tolist(), rel=1e-15)
    none = exact_quantiles(df.where("g = 6"), "v", [0.5], ["q"], count_name="n").first()
    assert (none.q, none.n) == (None, 0)


def _clean(spark, rows):
    df = trips_df(spark, rows)
    valid = cleaning.valid_trips(df)
    return cleaning.clean_trips_from_valid(valid, 0.0, 1e9)


def test_panel_mean_median_and_shares(spark):
    base = "2023-01-02 10:05:00"
    rows = [trip(base, distance=1.0, fare=f, payment=p) for f, p in [(1.0, 1), (2.0, 2), (3.0, 3), (10.0, None)]]
    cells = panel.hourly_zone_panel(_clean(spark, rows)).first()
    assert cells.avg_fare_per_mile == 4.0 and cells.median_fare_per_mile == 2.5
    assert cells.share_cash == 0.25 and cells.share_card == 0.25 and cells.trips == 4
    assert cells.low_trips_flag == 1
    odd = panel.hourly_zone_panel(_clean(spark, rows[:3])).first()
    assert odd.median_fare_per_mile == 2.0


def test_panel_without_payment_column_has_null_shares(spark):
    clean = _clean(spark, [trip("2023-01-02 10:05:00")]).drop("payment_type")
    row = panel.hourly_zone_panel(clean).first()
    assert row.share_cash is None and row.share_card is None


def _panel_row(spark, hour, zone, trips, distance=2.0, duration=10.0, price=5.0):
    return (hour, zone, price, price, distance, duration, hour.hour, hour.weekday(),
            int(hour.weekday() >= 5), int(hour.hour in (7, 8, 9, 16, 17, 18)), trips, 0.0, 1.0, int(trips < 10))


PANEL_SCHEMA = (
    "pickup_hour timestamp_ntz, PULocationID int, avg_fare_per_mile double, median_fare_per_mile double, "
    "avg_distance double, avg_duration_min double, hour int, day_of_week int, is_weekend int, rush_hour int, "
    "trips long, share_cash double, share_card double, low_trips_flag int"
)


def test_split_speed_and_volume_rules(spark):
    rows = [
        _panel_row(spark, datetime(2023, 1, 2, 10), 1, 9),
        _panel_row(spark, datetime(2023, 1, 2, 11), 1, 10),
        _panel_row(spark, datetime(2023, 1, 2, 12), 1, 12, distance=1.0, duration=60.0),  # 1 mph
        _panel_row(spark, datetime(2023, 1, 2, 13), 1, 12, distance=10.0, duration=10.0),  # 60 mph
        _panel_row(spark, datetime(2023, 3, 6, 11), 1, 3),
        _panel_row(spark, datetime(2023, 3, 6, 14), 1, 30),  # seen zone, unseen hour
    ]
    p = spark.createDataFrame(rows, PANEL_SCHEMA)
    f = features.model_input_features(p)
    splits = {(r.hour, r.split) for r in f.collect()}
    assert splits == {(11, "train"), (11, "holdout"), (14, "holdout")}
    zh = {r.hour: r.log_price_zh for r in f.where("split = 'holdout'").collect()}
    assert zh[14] == 0.0
    counts = features.unseen_holdout_counts(f).first()
    assert (counts.seen_zone_cells, counts.seen_zone_hour_cells) == (2, 1)
    summary = {r.split: r.cells for r in features.split_summary(p).collect()}
    assert summary == {"speed_dropped": 2, "train": 1, "holdout": 2, "excluded": 1}


def test_tier_boundaries(spark):
    vol = spark.createDataFrame([(z, 1000 - z) for z in range(1, 102)], "PULocationID int, trips long")
    t = {r.PULocationID: r.zone_seg for r in tiers.zone_tiers(vol).collect()}
    assert (t[30], t[31], t[100], t[101]) == ("core", "mid", "mid", "outer")
    cells = spark.createDataFrame([(999, 1)], "PULocationID int, rush_hour int")
    assert tiers.assign_segments(cells, tiers.zone_tiers(vol)).first().zone_seg == "outer"


def test_segment_policy_golden_values(spark):
    table = spark.createDataFrame(
        [("core", 0, 0, -0.3), ("core", 0, 1, -0.6), ("core", 0, 2, -0.9),
         ("core", 1, 0, -1.2), ("core", 1, 1, -1.4), ("core", 1, 2, -1.6),
         ("mid", 0, 0, -0.5), ("mid", 0, 1, -0.8), ("mid", 0, 2, -1.1),
         ("mid", 1, 0, -1.0), ("mid", 1, 1, -1.2), ("mid", 1, 2, -1.4),
         ("outer", 0, 0, -1.3), ("outer", 0, 1, -1.5), ("outer", 0, 2, -1.7),
         ("outer", 1, 0, -1.3), ("outer", 1, 1, -1.5), ("outer", 1, 2, -1.7)],
        "zone_seg string, rush_seg int, eps_idx int, eps double",
    )
    got = {(r.zone_seg, r.rush_seg): r for r in scenarios.robust_factors(table, ["zone_seg", "rush_seg"]).collect()}
    # Published results of the original study (factor, worst multiplier).
    expected = {
        ("core", 0): (1.2, 1.0183993761470242), ("core", 1): (0.8, 1.0456395525912732),
        ("mid", 0): (1.0, 1.0), ("mid", 1): (1.0, 1.0),
        ("outer", 0): (0.8, 1.069234599991188), ("outer", 1): (0.8, 1.069234599991188),
    }
    for key, (f, w) in expected.items():
        assert got[key].factor_robust == f
        assert got[key].worst_case_multiplier == pytest.approx(w, abs=1e-12)
    assert got[("mid", 1)].eps_list == "-1.0,-1.2,-1.4"
    curves = scenarios.scenario_curves(table, ["zone_seg", "rush_seg"]).collect()
    assert len(curves) == 378
    assert all(r.revenue_multiplier == pytest.approx(r.factor ** (1 + r.eps), rel=1e-14) for r in curves)
    assert sorted({r.factor for r in curves})[1] == 0.8200000000000001


def test_single_unit_elasticity_prefers_factor_one(spark):
    table = spark.createDataFrame([(7, 0, 0, -1.0)], "LocationID long, rush_seg int, eps_idx int, eps double")
    row = scenarios.robust_factors(table, ["LocationID", "rush_seg"]).first()
    assert row.factor_robust == 1.0 and row.worst_case_multiplier == 1.0


def test_zone_scenarios_drop_nulls_and_repeats(spark):
    table = spark.createDataFrame(
        [(1, 0, 0, -0.5, "survey"), (1, 0, 0, -0.5, "survey"), (1, 0, 1, None, "pilot"), (2, 1, 0, None, "expert")],
        "LocationID long, rush_seg int, eps_idx int, eps double, source string",
    )
    rows = scenarios.robust_factors(scenarios.zone_scenarios(table), ["LocationID", "rush_seg"]).collect()
    assert [(r.LocationID, r.n_scenarios, r.eps_list) for r in rows] == [(1, 1, "-0.5")]


def test_recommendation_flag_rules(spark):
    cells = spark.createDataFrame(
        [(19, 0, "core"), (20, 0, "core"), (500, 0, "outer"), (25, 1, "mid")],
        "trips long, low_trips_flag int, zone_seg string",
    )
    flags = [r.f for r in cells.select(policy.recommend_flag().alias("f")).collect()]
    assert flags == [0, 1, 0, 0]


def test_zone_policy_weights_and_zero_weight(spark):
    cells = spark.createDataFrame(
        [(1, 10, 1.2, 1.84, "core", 1), (1, 30, 0.8, 4.56, "core", 1), (2, 0, 1.0, 0.0, "mid", 1)],
        "PULocationID int, trips long, factor_robust double, worst_case_uplift_pct double, zone_seg string, recommend_flag int",
    )
    got = {r.PULocationID: r for r in policy.zone_policy(cells).collect()}
    assert got[1].factor_zone_weighted == pytest.approx(1.2 - 0.4 * 0.75)
    assert got[1].total_trips == 40
    assert got[2].factor_zone_weighted is None and got[2].avg_worst_uplift_pct is None


def test_histogram_edges_and_constant_column(spark):
    df = spark.createDataFrame([(float(v),) for v in range(5)], "x double")
    assert [r["count"] for r in profiling.histogram(df, "x", 4).orderBy("bin").collect()] == [1, 1, 1, 2]
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    bins = profiling.histogram(const, "x", 4).orderBy("bin").collect()
    assert bins[0].lower == 2.5 and bins[-1].upper == 3.5 and sum(r["count"] for r in bins) == 2


def test_heatmap_always_has_seven_days(spark):
    p = spark.createDataFrame([_panel_row(spark, datetime(2023, 1, 2, 10), 1, 4)], PANEL_SCHEMA)
    rows = profiling.weekday_hour_heatmap(p).orderBy("day_of_week").collect()
    assert len(rows) == 7 and rows[0].h10 == 4 and rows[1].h10 is None


def test_repeated_rows_count_null_and_nan_as_equal(spark):
    stored = spark.createDataFrame(
        [(1, None, float("nan")), (1, None, float("nan")), (1, 2, 1.0)], "a int, b int, c double"
    )
    row = cleaning.repeated_rows(stored, "t").first()
    assert (row.rows, row.distinct_rows, row.repeated_rows) == (3, 2, 1)


def test_duration_ignores_daylight_saving_change(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = trips_df(spark, [trip("2023-03-12 01:30:00", minutes=120.0)])
        assert cleaning.valid_trips(df).first().trip_duration_min == 120.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
