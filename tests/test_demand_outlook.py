"""Idle taxis, price summaries, uplift intervals, zone flows and change points against plain calculations."""

from __future__ import annotations

import itertools
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonefare.operators import flows, occupancy, price_sketches, uplift
from zonefare.operators.demand_shifts import cheapest_split
from zonefare.plans.study import Study, StudyInputs


@pytest.fixture(scope="module")
def study(spark, tiny_dir):
    """A study with the trips from taxi stands, whose busy cells get recommendations."""
    return Study(spark, StudyInputs.from_folder(tiny_dir).with_stand_trips(tiny_dir))


def test_idle_time_by_hand(spark):
    at = lambda day, hour, minute: datetime(2023, 1, day, hour, minute)
    trips = [(1, 2, at(1, 8, 0), at(1, 8, 30)), (2, 1, at(1, 8, 30), at(1, 9, 0)), (2, None, at(3, 8, 40), at(3, 9, 0)), (1, 1, at(1, 8, 10), at(1, 8, 20))]
    clean = spark.createDataFrame(trips, "PULocationID int, DOLocationID int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    found = {(r.PULocationID, r.pickup_hour): tuple(r)[2:] for r in occupancy.taxi_idle_time(clean).collect()}
    assert found == {
        (1, at(1, 8, 0)): (2, 0, None, None), (2, at(1, 8, 0)): (1, 1, 0.0, 0.0), (2, at(3, 8, 0)): (1, 1, 2 * 1440 + 10.0, 2 * 1440 + 10.0)
    }
    assert occupancy.taxi_idle_time(clean.limit(0)).count() == occupancy.trips_in_progress(clean.limit(0)).count() == 0


def test_price_summaries_within_their_rank_error(study):
    stored = price_sketches.daily_price_sketches(study.valid)
    first, last = date(2023, 1, 20), date(2023, 3, 10)
    prices = study.valid.where(F.to_date("tpep_pickup_datetime").between(first, last)).select("PULocationID", "fare_per_mile").toPandas()
    found = {r.PULocationID: r for r in price_sketches.typical_prices(stored, first, last).collect()}
    assert len(found) == prices.PULocationID.nunique()
    for zone, own in prices.groupby("PULocationID").fare_per_mile:
        own, row = np.sort(own), found[zone]
        assert row.trips == len(own)
        for value, share in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
            error = max(1, 0.01 * len(own))
            assert np.searchsorted(own, value) <= share * len(own) + error and np.searchsorted(own, value, side="right") >= share * len(own) - error


def test_uplift_interval_covers_a_known_mean(spark):
    rng = np.random.default_rng(1)
    rows = [(zone, datetime(2023, 3, day, 9), 1, 100.0, 100.0 + float(rng.normal(2, 1))) for zone in (1, 2) for day in range(1, 29)]
    rows += [(3, datetime(2023, 3, 5, 9), 1, 10.0, 11.0), (4, datetime(2023, 3, 5, 9), 0, 10.0, 99.0)]
    revenue = spark.createDataFrame(rows, "PULocationID int, pickup_hour timestamp_ntz, recommend_flag int, baseline_revenue double, worst_case_revenue_at_factor double")
    found = {r.PULocationID: r for r in uplift.uplift_interval(revenue).collect()}
    assert set(found) == {None, 1, 2, 3} and found[None].cells == 57
    for zone in (1, 2):
        values = np.array([row[4] for row in rows if row[0] == zone])
        half = 1.96 * values.std() / np.sqrt(28)  # of the mean of days drawn anew
        assert found[zone].uplift_pct == pytest.approx(values.mean() - 100)
        assert found[zone].lower_pct == pytest.approx(values.mean() - 100 - half, abs=0.08)
        assert found[zone].upper_pct == pytest.approx(values.mean() - 100 + half, abs=0.08)
    assert found[3].lower_pct == found[3].upper_pct == pytest.approx(10)
    assert sorted(map(str, found.values())) == sorted(map(str, uplift.uplift_interval(revenue).collect()))
    assert uplift.uplift_interval(revenue.limit(0)).count() == 0


def test_zone_flows_equal_the_dense_eigenvector(study):
    ranked, settled, _ = flows.zone_flow_ranking(study.clean)
    got, trips = ranked.orderBy("LocationID").toPandas(), study.clean.where("DOLocationID is not null").select("PULocationID", "DOLocationID").toPandas()
    size = len(got)
    place = {zone: n for n, zone in enumerate(got.LocationID)}
    moves = np.zeros((size, size))
    np.add.at(moves, (trips.PULocationID.map(place), trips.DOLocationID.map(place)), 1)
    leaving = moves.sum(axis=1, keepdims=True)
    chain = np.where(leaving > 0, 0.85 * moves / np.maximum(leaving, 1) + 0.15 / size, 1 / size)
    values, vectors = np.linalg.eig(chain.T)
    expected = np.real(vectors[:, np.argmax(np.real(values))])
    assert settled and np.allclose(got.taxi_share, expected / expected.sum(), rtol=1e-6)
    assert sorted(got.flow_rank) == list(range(1, size + 1)) and got.pickups.sum() == got.dropoffs.sum() == len(trips)


@pytest.mark.parametrize("seed", range(6))
def test_change_points_are_the_cheapest_of_all_splits(seed):
    rng = np.random.default_rng(seed)
    everywhere = rng.poisson(200, 14).astype(float)
    own = rng.poisson(np.where(np.arange(14) < 5 + seed, 0.05, 0.3) * everywhere).astype(float)
    if seed == 5:
        own, everywhere[:3] = own * 0 + 1, 0  # days without any trip in the city
        own[:3] = 0
    share = own.sum() / everywhere.sum()
    expected = share * everywhere[everywhere > 0]
    penalty = max(1, np.mean((own[everywhere > 0] - expected) ** 2 / expected)) * np.log(14)
    splits = []
    for count in range(5):
        for cuts in itertools.combinations(range(3, 12), count):
            ends = [0, *cuts, 14]
            runs = list(zip(ends[:-1], ends[1:]))
            if all(b - a >= 3 for a, b in runs):
                cost = sum(-own[a:b].sum() * np.log(own[a:b].sum() / everywhere[a:b].sum()) if own[a:b].sum() else 0 for a, b in runs)
                splits.append((cost + count * penalty, runs))
    least = min(splits)[0]
    best = min((runs for cost, runs in splits if cost <= least + 1e-6), key=lambda runs: [b for _, b in runs])
    assert cheapest_split(own, everywhere, 3) == best


def test_a_planted_shift_is_found():
    everywhere = np.full(90, 10_000.0)
    own = np.where(np.arange(90) < 40, 500.0, 800.0)
    assert cheapest_split(own, everywhere, 7)[0] == (0, 40) or cheapest_split(own, everywhere, 7) == [(0, 40), (40, 90)]
