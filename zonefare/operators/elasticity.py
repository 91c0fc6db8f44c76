"""A price elasticity for every zone-hour, shrunk towards a common one.

The model is the Poisson baseline with one more term per zone-hour: its own price response,
penalised like every other coefficient. With the common coefficients ``beta`` given, the level
and the price response of each zone-hour solve a problem of their own in two unknowns. A Newton
step for ``beta`` therefore needs one pass over the zone-hours: each task solves its own, and
returns a gradient and a curvature matrix in ``beta``, a few dozen numbers wide. Nothing
is kept between passes but ``beta``, so a lost executor costs its tasks of one pass only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonefare.config import DEFAULT, StudyConfig
from zonefare.operators.demand_models import PoissonBaseline

_PRICE = 1  # place of the price among the dense terms, after the intercept


def _solve_groups(y, x, price, group, size, beta, penalty):
    """Level and price response of every group for a given ``beta``, by damped Newton steps."""
    total = lambda values: np.bincount(group, values, size)
    fixed = x @ beta

    def objective(u):
        eta = fixed + u[0][group] + u[1][group] * price
        mu = np.exp(np.minimum(eta, 700.0))
        return total(mu - y * eta) + penalty / 2 * (u**2).sum(axis=0), mu

    start = np.log((total(y) + 1e-3) / total(np.exp(fixed)))
    u = np.stack([start, np.zeros(size)])
    value, mu = objective(u)
    for _ in range(200):
        slope = np.stack([total(mu - y), total((mu - y) * price)]) + penalty * u
        a, b, c = total(mu) + penalty, total(mu * price), total(mu * price * price) + penalty
        step = np.stack([c * slope[0] - b * slope[1], a * slope[1] - b * slope[0]]) / (a * c - b * b)
        if np.abs(step).max(initial=0.0) < 1e-11:
            break
        share = np.ones(size)
        for _ in range(50):
            moved, new_mu = objective(u - share * step)
            worse = moved > value + 1e-12 * np.abs(value)
            if not worse.any():
                break
            share[worse] /= 2
        u = u - share * step
        value, mu = objective(u)
    return u, value, mu, (a, b, c)


def _flat(rows: pd.DataFrame, terms: int):
    """The cells of a batch of groups as arrays, and each cell's group."""
    counts = rows["y"].map(len).to_numpy()
    x = np.concatenate(rows["x"].to_list()).reshape(-1, terms)
    return np.concatenate(rows["y"].to_list()), x, np.repeat(np.arange(len(rows)), counts)


def fit_zone_hour_elasticity(train: DataFrame, model: PoissonBaseline, cfg: StudyConfig = DEFAULT) -> tuple[DataFrame, bool]:
    """The price elasticity of every training zone-hour, and whether the fit converged.

    ``model`` is the baseline fitted on the same cells; its scales are used and its coefficients
    are the start. A zone-hour has at most one cell a day, so its cells fit in one row.
    """
    x = model.dense_columns(neutral_price=False)
    groups = (
        train.groupBy("PULocationID", "hour")
        .agg(
            F.min("rush_hour").cast("int").alias("rush_seg"), F.count(F.lit(1)).alias("train_cells"),
            F.collect_list(F.struct(F.col("trips").cast("double").alias("y"), F.array(*x).alias("x"))).alias("cells"),
        )
        .select("PULocationID", "hour", "rush_seg", "train_cells", F.col("cells.y").alias("y"), F.flatten("cells.x").alias("x"))
        .checkpoint()
    )
    penalty, terms = model.fit.penalty, len(x)
    ridge = penalty * np.r_[0.0, np.ones(terms - 1)]

    def derivatives(beta: np.ndarray):
        def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                if not len(rows):
                    continue
                y, x, group = _flat(rows, terms)
                price = x[:, _PRICE]
                _, value, mu, (a, b, c) = _solve_groups(y, x, price, group, len(rows), beta, penalty)
                weighted = x * mu[:, None]
                level = np.stack([np.bincount(group, column, len(rows)) for column in weighted.T], axis=1)
                response = np.stack([np.bincount(group, column * price, len(rows)) for column in weighted.T], axis=1)
                det = (a * c - b * b)[:, None]
                curve = weighted.T @ x - level.T @ ((c[:, None] * level - b[:, None] * response) / det)
                curve -= response.T @ ((a[:, None] * response - b[:, None] * level) / det)
                yield pd.DataFrame({"value": [value.sum()], "slope": [x.T @ (mu - y)], "curve": [curve.ravel()]})

        found = groups.select("y", "x").mapInPandas(partial, "value double, slope array<double>, curve array<double>")
        places = lambda name, size: [F.sum(F.col(name)[i]).alias(f"{name}{i}") for i in range(size)]
        sums = np.array(found.agg(F.sum("value"), *places("slope", terms), *places("curve", terms * terms)).first(), dtype=float)
        value = sums[0] + (ridge * beta**2).sum() / 2
        return value, sums[1 : terms + 1] + ridge * beta, sums[terms + 1 :].reshape(terms, terms) + np.diag(ridge)

    beta, best, converged = model.fit.beta.copy(), math.inf, False
    step = np.zeros(terms)
    for _ in range(cfg.max_iter):
        value, slope, curve = derivatives(beta)
        if value > best + 1e-11 * abs(best):
            step /= 2
            beta = beta + step
            continue
        best = value
        step = np.linalg.lstsq(curve, slope, rcond=1e-13)[0]
        if np.abs(step).max() < cfg.tol:
            converged = True
            break
        beta = beta - step

    scale = model.scales["log_price_zh"]

    def elasticities(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if not len(rows):
                continue
            y, x, group = _flat(rows, terms)
            (_, own), *_ = _solve_groups(y, x, x[:, _PRICE], group, len(rows), beta, penalty)
            yield rows[["PULocationID", "hour", "rush_seg", "train_cells"]].assign(eps=(beta[_PRICE] + own) / scale)

    kept = "PULocationID int, hour int, rush_seg int, train_cells long, eps double"
    return groups.mapInPandas(elasticities, kept), converged
