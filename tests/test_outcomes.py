"""Model errors, revenue and reports against values worked out with pandas from the same cells."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from zonefare.config import DEFAULT
from zonefare.operators import cleaning, demand_models, elasticity, evaluation, policy
from zonefare.operators.supply import zone_hour_supply_balance
from zonefare.plans import jobs, queries
from zonefare.plans.study import Study, StudyInputs

KEY = ["pickup_hour", "PULocationID"]


@pytest.fixture(scope="module")
def study(spark, tiny_dir):
    """A study with the trips from taxi stands, whose busy cells get recommendations."""
    return Study(spark, StudyInputs.from_folder(tiny_dir).with_stand_trips(tiny_dir))


@pytest.fixture(scope="module")
def revenue(study):
    return study.revenue.toPandas()


def _close(got, expected):
    assert got == pytest.approx(expected, rel=1e-9, abs=1e-9, nan_ok=True)


def test_baseline_predictions(study):
    got = study.baseline_predictions.toPandas()
    beta = {r.term: r.coefficient / r.scale for r in demand_models.poisson_coefficients(study.poisson).collect()}
    eta = beta["intercept"] + sum(beta[c] * got[c] for c in demand_models.NUMERIC_FEATURES if c != "log_price_zh")
    eta += got["day_of_week"].map(lambda d: beta.get(f"day_of_week={d}", 0.0)) + got["zone_hour"].map(lambda z: beta[f"zone_hour={z}"])
    assert len(got) and np.allclose(got["q_base_pred"], np.exp(eta), rtol=1e-9)


def test_revenue_and_uplift(study, revenue):
    base = revenue.avg_fare_per_mile * revenue.avg_distance * revenue.q_base_pred
    assert np.allclose(revenue.baseline_revenue, base)
    assert np.allclose(revenue.worst_case_revenue_at_factor, base * revenue.worst_case_multiplier)
    chosen = revenue.recommend_flag == 1
    assert chosen.any() and not chosen.all()
    expected = 100 * ((base * revenue.worst_case_multiplier)[chosen].sum() / base[chosen].sum() - 1)
    row = policy.total_uplift(study.revenue).first()
    assert row["recommended_cells"] == chosen.sum()
    _close(row["uplift_pct"], expected)


def test_coverage_and_top_zones(study, revenue):
    cells = study.cells.toPandas()
    chosen = cells[cells.recommend_flag == 1]
    row = policy.recommendation_coverage(study.cells).first()
    assert 0 < row["recommended_cells"] == len(chosen) < row["cells"] == len(cells)
    _close(row["coverage_pct"], 100 * len(chosen) / len(cells))
    trips = chosen.groupby("PULocationID").trips.sum()
    expected = sorted(trips.items(), key=lambda zone: (-zone[1], zone[0]))
    got = policy.top_policy_zones(study.zone_policy, 3).collect()
    assert [(r["rank"], r["PULocationID"], r["total_trips"]) for r in got] == [(n, *zone) for n, zone in enumerate(expected[:3], 1)]


def test_backtest(study, revenue):
    known = evaluation.zone_hour_policy(
        study.train, study.tiers, study.segment_policy, pd.Timestamp(2023, 2, 1), pd.Timestamp(2023, 3, 1)
    )
    got = evaluation.policy_backtest(study.holdout, known, study.revenue).toPandas()
    train, holdout = study.train.toPandas(), study.holdout.toPandas()
    tier = study.tiers.toPandas().set_index("PULocationID").zone_seg
    worst = study.segment_policy.toPandas().set_index(["zone_seg", "rush_seg"]).worst_case_multiplier
    busy = train[(train.pickup_hour >= "2023-02-01") & (train.trips >= 20)]
    covered = {(z, h) for z, h in zip(busy.PULocationID, busy.hour) if tier[z] != "outer"}
    scored = holdout[[key in covered for key in zip(holdout.PULocationID, holdout.hour)]]
    r = scored.avg_fare_per_mile * scored.avg_distance * scored.trips
    w = np.array([worst[tier[z], rush] for z, rush in zip(scored.PULocationID, scored.rush_hour)])
    assert len(scored) and len(got) == holdout.PULocationID.nunique() + 1
    total = got[got.PULocationID.isna()].iloc[0]
    assert total.scored_cells == len(scored) and total.recommended_cells == (revenue.recommend_flag == 1).sum()
    _close(total.revenue, r.sum())
    _close(total.backtest_uplift_pct, 100 * (r * (w - 1)).sum() / r.sum())
    zones = got[got.PULocationID.notna()]
    assert zones.scored_cells.sum() == len(scored)
    assert zones[zones.scored_cells == 0].backtest_uplift_pct.isna().all()


def test_prediction_errors(spark):
    cells = spark.createDataFrame([(3, 1.0, 3.0), (5, 9.0, 5.0)], "trips long, a double, b double")
    got = {r["model"]: tuple(r)[1:] for r in evaluation.prediction_errors(cells, {"one": "a", "two": "b"}).collect()}
    assert got == {"one": (2, 3.0, pytest.approx(10**0.5), 1.0), "two": (2, 0.0, 0.0, 0.0)}
    none = evaluation.prediction_errors(cells.limit(0), {"one": "a"}).first()
    assert tuple(none) == ("one", 0, None, None, None)


def test_zone_hour_elasticities_match_a_dense_fit(study):
    fitted, converged = elasticity.fit_zone_hour_elasticity(study.train, study.poisson)
    got = fitted.toPandas().set_index(["PULocationID", "hour"])
    cells = study.train.toPandas()
    scale = {c: cells[c].std(ddof=0) or 1.0 for c in demand_models.NUMERIC_FEATURES}
    zone_hour = pd.get_dummies(cells.zone_hour).astype(float)
    price = cells.log_price_zh / scale["log_price_zh"]
    x = np.column_stack([
        np.ones(len(cells)), *[cells[c] / scale[c] for c in demand_models.NUMERIC_FEATURES],
        pd.get_dummies(cells.day_of_week).astype(float), zone_hour, zone_hour.mul(price, axis=0),
    ])
    ridge = len(cells) * DEFAULT.poisson_alpha * np.r_[0.0, np.ones(x.shape[1] - 1)]
    beta = np.zeros(x.shape[1])
    beta[0] = np.log(cells.trips.mean())
    for _ in range(100):
        mu = np.exp(x @ beta)
        step = np.linalg.solve((x * mu[:, None]).T @ x + np.diag(ridge), x.T @ (mu - cells.trips) + ridge * beta)
        beta -= step
        if np.abs(step).max() < 1e-12:
            break
    own = pd.Series(beta[-zone_hour.shape[1]:], zone_hour.columns)
    assert converged and len(got) == len(own)
    for (zone, hour), row in got.iterrows():
        assert row.eps == pytest.approx((beta[1] + own[f"{zone}_{hour}"]) / scale["log_price_zh"], rel=1e-5, abs=1e-7)


def test_supply_balance(study):
    got = zone_hour_supply_balance(study.clean).toPandas()
    clean = study.clean.select("pickup_hour", "PULocationID", "dropoff_datetime", "DOLocationID").toPandas()
    left = clean.groupby(["pickup_hour", "PULocationID"]).size()
    came = clean.dropna().groupby([clean.dropoff_datetime.dt.floor("h"), "DOLocationID"]).size()
    table = pd.DataFrame({"pickups": left.rename_axis(["h", "z"]), "dropoffs": came.rename_axis(["h", "z"])}).fillna(0)
    table["balance"] = (table.dropoffs - table.pickups).sort_index().groupby("z").cumsum()
    got = got.set_index(["hour_start", "LocationID"])
    assert len(got) == len(table)
    joined = got.join(table.rename_axis(["hour_start", "LocationID"]), rsuffix="_expected")
    for name in ("pickups", "dropoffs", "balance"):
        assert (joined[name] == joined[f"{name}_expected"]).all()


def test_dashboard_and_reports(spark, study, scratch_dir, revenue):
    zones = jobs.build_dashboard_tables(study, f"{scratch_dir}/pages").toPandas()
    assert zones.LocationID.is_unique and len(zones) >= 265
    assert zones.trips.sum() == study.clean.count()
    assert zones.recommended_trips.sum() == revenue[revenue.recommend_flag == 1].trips.sum()
    reports = {r["report"]: r["rows"] for r in jobs.export_csv_reports(study, scratch_dir).collect()}
    assert len(reports) == 7 and reports["hourly_zone_panel"] == study.panel.count()
    assert reports["pricing_policy_granular"] == len(revenue)
    table = pd.read_csv(f"{scratch_dir}/pricing_policy_zone_agg.csv")
    assert len(table) and (table.total_trips.diff().dropna() <= 0).all()


def test_negative_binomial_errors(study):
    cells = study.negbin_predictions.toPandas()
    row = study.negbin_metrics(study.negbin_predictions).first()
    error = cells.pred - cells.trips
    assert row["rows"] == len(cells) > 0
    _close((row["MAE"], row["RMSE"]), (error.abs().mean(), (error**2).mean() ** 0.5))
    seen = jobs.demand_models_predictions_all_seen(study).where("seen_zone_hour")
    joined = seen.select(*KEY, F.col("pred").alias("other")).toPandas().merge(cells, on=KEY)
    assert len(joined) == len(cells) and np.allclose(joined.pred, joined.other)


def test_schema_drift(spark, tiny_dir):
    found = {(r["source_table"], r["column_name"].lower()): r.asDict() for r in queries.schema_drift_report(spark, tiny_dir).collect()}
    fees = [found[f"trips_2023_0{month}", "airport_fee"] for month in (1, 2, 3)]
    assert [row["present"] for row in fees] == [True, True, False]
    assert fees[1]["stored_name"] == "Airport_fee" and fees[2]["stored_name"] is None


def test_exploratory_views_count_every_cell(spark, tiny_dir):
    clean, _ = cleaning.clean_trips(Study.from_folder(spark, tiny_dir).raw)
    trips, cells = clean.count(), clean.select(*KEY).distinct().count()
    totals = {r["view"]: r["total"] for r in queries.explore_panel(spark, tiny_dir).groupBy("view").agg(F.sum("value").alias("total")).collect()}
    assert totals["avg_price_histogram"] == totals["trips_histogram"] == cells
    assert totals["weekday_hour_heatmap"] == trips >= totals["top_zones"] > 0


def test_approximate_quantiles_are_close(spark, tiny_dir):
    study = Study.from_folder(spark, tiny_dir)
    lower, upper, n = study.bounds
    row = queries.approx_trim_bounds(spark, tiny_dir).first()
    assert row["n"] == n and (row["p01"], row["p99"]) == pytest.approx((lower, upper), rel=0.05)
    prices = study.clean.select(*KEY, "fare_per_mile").toPandas().groupby(KEY).fare_per_mile.agg(set)
    for r in queries.approx_cell_median_price(spark, tiny_dir).collect():
        assert r["approx_median_fare_per_mile"] in prices[r["pickup_hour"], r["PULocationID"]]
    trips = study.panel.select("trips").toPandas().trips
    got = queries.approx_panel_trips_quartiles(spark, tiny_dir).first()
    assert tuple(got) == (len(trips), *trips.quantile([0.25, 0.5, 0.75], interpolation="lower"))


def test_totals_need_no_median(study):
    plan = study.panel.groupBy("PULocationID").agg(F.sum("trips"))._jdf.queryExecution().optimizedPlan().toString()
    assert "row_number" not in plan
