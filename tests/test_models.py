"""The count models agree with an independent dense NumPy solution of the same problem."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from zonefare.config import DEFAULT
from zonefare.operators import demand_models, dispersion

NUMERIC = demand_models.NUMERIC_FEATURES


def _training_cells(seed: int = 7, groups: int = 12, per_group: int = 9) -> pd.DataFrame:
    """Training cells built for the test: zone-hour groups with a known price response."""
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(groups):
        zone, hour = 1 + g % 5, g % 24
        level = rng.normal(2.5, 0.6)
        for _ in range(per_group):
            dow = int(rng.integers(0, 7))
            dist = float(np.exp(rng.normal(0.8, 0.2)))
            dur = float(np.exp(rng.normal(2.4, 0.2)))
            price_dev = float(rng.normal(0, 0.1))
            mu = np.exp(level - 0.8 * price_dev + 0.2 * np.log(dist) + 0.05 * dow)
            rows.append({
                "zone_hour": f"{zone}_{hour}", "PULocationID": zone, "hour": hour,
                "trips": int(rng.negative_binomial(2, 2 / (2 + mu))) + 1, "day_of_week": dow,
                "log_price_zh": price_dev, "log_distance": np.log(dist), "log_duration": np.log(dur),
                "log_speed": np.log(dist / (dur / 60.0)), "rush_hour": int(hour in (7, 8, 9, 16, 17, 18)),
                "is_weekend": int(dow >= 5),
            })
    return pd.DataFrame(rows)


def _dense_poisson(df: pd.DataFrame, alpha: float):
    """Newton's method on the full one-hot design, ridge on all but the intercept."""
    y = df["trips"].to_numpy(float)
    scales = {c: (df[c].std(ddof=0) or 1.0) for c in NUMERIC}
    days = sorted(df["day_of_week"].unique())
    groups = sorted(df["zone_hour"].unique())
    cols = [np.ones(len(df))] + [df[c].to_numpy(float) / scales[c] for c in NUMERIC]
    cols += [(df["day_of_week"] == d).to_numpy(float) for d in days]
    cols += [(df["zone_hour"] == g).to_numpy(float) for g in groups]
    X = np.column_stack(cols)
    n, p = X.shape
    pen = np.ones(p)
    pen[0] = 0.0
    beta = np.zeros(p)
    beta[0] = np.log(y.mean())
    for _ in range(200):
        mu = np.exp(X @ beta)
        grad = X.T @ (mu - y) / n + alpha * pen * beta
        hess = (X * mu[:, None]).T @ X / n + alpha * np.diag(pen)
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    names = ["intercept"] + NUMERIC + [f"day_of_week={d}" for d in days] + [f"zone_hour={g}" for g in groups]
    return dict(zip(names, beta)), scales


def test_poisson_matches_dense_newton(spark):
    cells = _training_cells()
    fit = demand_models.fit_poisson_baseline(spark.createDataFrame(cells), DEFAULT)
    got = {r.term: r.coefficient for r in demand_models.poisson_coefficients(fit).collect()}
    expected, scales = _dense_poisson(cells, DEFAULT.poisson_alpha)
    assert fit.fit.converged
    assert set(got) == set(expected)
    for term, value in expected.items():
        assert got[term] == pytest.approx(value, rel=1e-6, abs=1e-8), term
    for c in NUMERIC:
        assert fit.scales[c] == pytest.approx(scales[c], rel=1e-12)


def _dense_negbin(df: pd.DataFrame):
    """IRLS on the full design with minimum-norm steps (aliased terms included)."""
    y = df["trips"].to_numpy(float)
    days = sorted(df["day_of_week"].unique())
    groups = sorted(df["zone_hour"].unique())
    cols = [df[c].to_numpy(float) for c in ["log_price_zh", "log_distance", "log_duration", "log_speed",
                                             "rush_hour", "is_weekend"]]
    cols += [(df["day_of_week"] == d).to_numpy(float) for d in days[1:]]
    cols += [(df["zone_hour"] == g).to_numpy(float) for g in groups]
    X = np.column_stack(cols)
    mu = (y + y.mean()) / 2
    eta = np.log(mu)
    for _ in range(200):
        w = mu / (1 + mu)
        z = eta + (y - mu) / mu
        beta = np.linalg.lstsq(X * np.sqrt(w)[:, None], z * np.sqrt(w), rcond=None)[0]
        new = X @ beta
        done = np.max(np.abs(new - eta)) < 1e-12
        eta, mu = new, np.exp(new)
        if done:
            break
    return beta[0], mu


def test_negbin_price_coefficient_and_predictions_match_dense_fit(spark):
    cells = _training_cells(seed=11)
    sdf = spark.createDataFrame(cells)
    model = demand_models.fit_negbin(sdf, DEFAULT)
    coef, mu = _dense_negbin(cells)
    assert model.fit.converged
    assert model.fit.coefficient("log_price_zh") == pytest.approx(coef, rel=1e-6)
    keyed = spark.createDataFrame(cells.assign(row=np.arange(len(cells))))
    got = demand_models.negbin_predict(model, keyed).toPandas().sort_values("row")["pred"].to_numpy()
    assert np.allclose(got, mu, rtol=1e-6)
    assert set(demand_models.NEGBIN_ALIASED) <= set(model.fit.aliased)


def test_negbin_summary_standard_errors(spark):
    cells = _training_cells(seed=3)
    sdf = spark.createDataFrame(cells)
    model = demand_models.fit_negbin(sdf, DEFAULT)
    table = {r.term: r for r in demand_models.negbin_summary(model, sdf).collect()}
    row = table["log_price_zh"]
    assert row.std_error > 0 and row.ci_lower < row.estimate < row.ci_upper
    assert 0.0 <= row.p_value <= 1.0
    assert table["log_speed"].aliased and table["log_speed"].estimate is None
    assert table["deviance"].estimate > 0
    _, mu = _dense_negbin(cells)
    numbers = ["log_price_zh", "log_distance", "log_duration"]
    weekdays, groups = pd.get_dummies(cells.day_of_week).iloc[:, 1:], pd.get_dummies(cells.zone_hour)
    x = np.column_stack([cells[numbers], weekdays, groups]).astype(float)
    errors = np.sqrt(np.diag(np.linalg.inv((x * (mu / (1 + mu))[:, None]).T @ x)))
    terms = numbers + [f"day_of_week={day}" for day in weekdays] + [f"zone_hour={group}" for group in groups]
    assert set(terms) == {r.term for r in table.values() if r.std_error is not None}
    for term, error in zip(terms, errors, strict=True):
        assert table[term].std_error == pytest.approx(error, rel=1e-5), term


def test_likeliest_dispersion(spark):
    cells = _training_cells(seed=5, groups=20, per_group=60)  # their trips are drawn with a dispersion of 0.5
    found, converged = dispersion.demand_dispersion(spark.createDataFrame(cells))
    rows = {r["choice"]: r for r in found.collect()}
    assert converged and rows["fitted"]["dispersion"] == pytest.approx(0.45, abs=0.1)
    assert (rows["poisson"]["dispersion"], rows["fixed"]["dispersion"]) == (0.0, 1.0)

    def likelihood(a):
        model = demand_models.fit_negbin(spark.createDataFrame(cells), DEFAULT.with_(negbin_dispersion=a))
        means = demand_models.negbin_predict(model, spark.createDataFrame(cells)).select("trips", "pred").collect()
        return sum(
            math.lgamma(y + 1 / a) - math.lgamma(1 / a) - math.lgamma(y + 1) + y * math.log(a * mu) - (y + 1 / a) * math.log1p(a * mu)
            for y, mu in means
        )

    best = rows["fitted"]["dispersion"]
    assert rows["fixed"]["log_likelihood"] == pytest.approx(likelihood(1.0), rel=1e-9)
    assert rows["fitted"]["log_likelihood"] > max(likelihood(best * 1.02), likelihood(best / 1.02), rows["poisson"]["log_likelihood"])


def test_even_demand_has_no_dispersion(spark):
    cells = _training_cells(seed=6).assign(trips=20)
    found, _ = dispersion.demand_dispersion(spark.createDataFrame(cells))
    rows = {r["choice"]: tuple(r)[1:] for r in found.collect()}
    assert rows["fitted"] == rows["poisson"] and rows["fitted"][0] == 0.0
    assert dispersion.demand_dispersion(spark.createDataFrame(cells).limit(0))[0].count() == 0
