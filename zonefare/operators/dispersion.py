"""How much demand scatters around its mean: the dispersion of the negative binomial, by maximum likelihood.

The demand model fixes the variance at ``mu + a mu^2`` with ``a = 1``. Here ``a`` is fitted with all
other terms, in turns: the best ``a`` for the current means, then new means for that ``a``. Both steps
raise the same likelihood, and as they hardly depend on each other, a few turns suffice.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonefare.config import DEFAULT, StudyConfig
from zonefare.operators import demand_models
from zonefare.session import stored

_POWERS = (-6.0, 3.0)  # a positive dispersion is sought between these powers of ten
_TRIED = 25  # values compared in one pass over the cells
_PASSES = 5  # each narrows the range by a factor of twelve
_CLOSE = 1e-4  # relative change of the dispersion that ends the turns
_MAX_TURNS = 30


def demand_dispersion(train: DataFrame, cfg: StudyConfig = DEFAULT) -> tuple[DataFrame, bool]:
    """Fit and price coefficient with no dispersion, with that of the study, and with the likeliest one.

    Returns a row for each ``choice`` (``poisson``, ``fixed``, ``fitted``) with the full log-likelihood,
    and whether all fits converged. ``fitted`` is 0 if no positive dispersion does better than none.
    Without training cells there are no rows.
    """
    schema = "choice string, dispersion double, coef_log_price_zh double, log_likelihood double, train_rows long"
    spark = train.sparkSession
    train = stored(train.select("zone_hour", "trips", "day_of_week", *demand_models.NEGBIN_DENSE), "dispersion")
    if train.isEmpty():
        return spark.createDataFrame([], schema), True
    from_counts = _likelihood_of_counts(train)
    converged = True

    def fit(a: float) -> tuple[tuple, DataFrame]:
        nonlocal converged
        model = demand_models.fit_negbin(train, cfg.with_(negbin_dispersion=a))
        converged &= model.fit.converged
        cells = stored(demand_models.negbin_predict(model, train).select("trips", "pred"), "dispersion-means")
        likelihood = float(log_likelihoods(cells, [a], from_counts)[0])
        return (a, model.fit.coefficient("log_price_zh"), likelihood, model.fit.n_rows), cells

    poisson, even = fit(0.0)
    fixed, cells = fit(cfg.negbin_dispersion)
    fitted = fixed
    for _ in range(_MAX_TURNS):
        a = _likeliest(cells, from_counts)
        if abs(a - fitted[0]) <= _CLOSE * a:
            break
        fitted, cells = fit(a) if a else (poisson, even)
    else:
        converged = False
    fitted = max(fitted, poisson, key=lambda row: row[2])
    return spark.createDataFrame([("poisson", *poisson), ("fixed", *fixed), ("fitted", *fitted)], schema), converged


def _likelihood_of_counts(cells: DataFrame) -> Callable[[float], float]:
    """The part of the log-likelihood that depends on trips and dispersion only, not on the means.

    For one cell it is the sum of ``ln((1 + a j) / (j + 1))`` over ``j`` below its trips.
    """
    rows = cells.groupBy("trips").count().collect()  # a row for each number of trips that a cell can have
    cells_with = np.bincount([row["trips"] for row in rows], [row["count"] for row in rows])
    more_than = cells_with[::-1].cumsum()[::-1][1:]
    below = np.arange(len(more_than))
    return lambda a: float(more_than @ (np.log1p(a * below) - np.log(below + 1.0)))


def log_likelihoods(cells: DataFrame, dispersions: list[float], from_counts: Callable[[float], float]) -> np.ndarray:
    """Log-likelihood of ``trips`` with means ``pred`` at each dispersion, in one pass."""
    y, mu = F.col("trips").cast("double"), F.col("pred")
    spread = lambda a: (y + 1 / a) * F.log1p(a * mu) if a else mu
    sums = cells.agg(*[F.sum(y * F.log(mu) - spread(float(a))).alias(f"at{n}") for n, a in enumerate(dispersions)]).first()
    return np.array(sums) + [from_counts(a) for a in dispersions]


def _likeliest(cells: DataFrame, from_counts: Callable[[float], float]) -> float:
    """The dispersion with the greatest likelihood for given means; 0 if that lies below the range."""
    low, high = _POWERS
    for _ in range(_PASSES):
        powers = np.linspace(low, high, _TRIED)
        best = powers[np.argmax(log_likelihoods(cells, list(10**powers), from_counts))]
        step = powers[1] - powers[0]
        low, high = max(best - step, _POWERS[0]), min(best + step, _POWERS[1])
    return float(10**best) if best > _POWERS[0] else 0.0
