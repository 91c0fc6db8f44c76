"""The two demand models of the study, built on the fixed-effect IRLS job.

* Poisson baseline: ridge-penalised Poisson regression of cell trips on six
  numeric features (each divided by its training population deviation), one
  indicator per weekday and one effect per zone-hour, every coefficient but
  the intercept penalised. It predicts the demand of holdout cells at a
  neutral price (``log_price_zh = 0``), the base of the revenue estimate.
* Negative binomial with dispersion fixed at 1: unpenalised, with weekday and
  zone-by-hour fixed effects. Its price coefficient measures the demand
  response to price deviations within a zone-hour.

In the negative-binomial design ``rush_hour`` is a function of the hour,
``is_weekend`` of the weekday, and ``log_speed`` equals
``log_distance - log_duration + ln 60`` on every cell that passes the speed
filter, so those three terms are aliased and not estimated; the price
coefficient and all predictions are unaffected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonefare.config import DEFAULT, StudyConfig
from zonefare.operators.glm import FixedEffectFit, fit_fixed_effect_glm

NUMERIC_FEATURES = ["log_price_zh", "log_distance", "log_duration", "log_speed", "rush_hour", "is_weekend"]
NEGBIN_DENSE = ["log_price_zh", "log_distance", "log_duration"]
NEGBIN_ALIASED = ["log_speed", "rush_hour", "is_weekend"]
_Z95 = 1.959963984540054


def _weekdays(train: DataFrame) -> list[int]:
    """Weekday levels present in training (at most seven values)."""
    return sorted(int(r[0]) for r in train.select("day_of_week").distinct().collect() if r[0] is not None)


def _indicator(col: str, level: int) -> Column:
    return (F.col(col) == F.lit(level)).cast("double")


@dataclass
class PoissonBaseline:
    fit: FixedEffectFit
    scales: dict[str, float]
    weekdays: list[int]

    def dense_columns(self, neutral_price: bool) -> list[Column]:
        cols = [F.lit(1.0)]
        for c in NUMERIC_FEATURES:
            value = F.lit(0.0) if (neutral_price and c == "log_price_zh") else F.col(c).cast("double")
            cols.append(value / F.lit(self.scales[c]))
        cols += [_indicator("day_of_week", d) for d in self.weekdays]
        return cols


def fit_poisson_baseline(train: DataFrame, cfg: StudyConfig = DEFAULT) -> PoissonBaseline:
    """Fit the ridge Poisson model of ``trips`` on training cells."""
    train = train.select("zone_hour", "trips", "day_of_week", *NUMERIC_FEATURES).checkpoint()
    devs = train.agg(*[F.stddev_pop(F.col(c).cast("double")).alias(c) for c in NUMERIC_FEATURES]).first()
    scales = {c: (float(devs[c]) if devs[c] else 1.0) for c in NUMERIC_FEATURES}
    weekdays = _weekdays(train)
    dense = [("intercept", F.lit(1.0))]
    dense += [(c, F.col(c).cast("double") / F.lit(scales[c])) for c in NUMERIC_FEATURES]
    dense += [(f"day_of_week={d}", _indicator("day_of_week", d)) for d in weekdays]
    n = train.count()
    fit = fit_fixed_effect_glm(
        train, "trips", dense, "zone_hour",
        dispersion=0.0, penalty=n * cfg.poisson_alpha,
        penalized=[False] + [True] * (len(dense) - 1),
        max_iter=cfg.max_iter, tol=cfg.tol,
    )
    return PoissonBaseline(fit, scales, weekdays)


def poisson_coefficients(model: PoissonBaseline) -> DataFrame:
    """One row per term: intercept, scaled features, weekday and zone-hour indicators."""
    fit = model.fit
    spark = fit.effects.sparkSession
    rows = [(t, float(b), model.scales.get(t, 1.0)) for t, b in zip(fit.terms, fit.beta)]
    dense = spark.createDataFrame(rows, "term string, coefficient double, scale double")
    effects = fit.effects.select(
        F.concat(F.lit("zone_hour="), F.col("zone_hour")).alias("term"),
        F.col("gamma").alias("coefficient"),
        F.lit(1.0).alias("scale"),
    )
    return dense.unionByName(effects)


def predict_baseline(
    model: PoissonBaseline, scoreable: DataFrame, cfg: StudyConfig = DEFAULT, neutral_price: bool = True
) -> DataFrame:
    """Baseline demand ``q_base_pred`` of holdout cells, at a neutral price or at their own."""
    fit = model.fit
    xb = sum((c * F.lit(float(b)) for c, b in zip(model.dense_columns(neutral_price), fit.beta)), F.lit(0.0))
    effects = fit.effects.select("zone_hour", F.col("gamma").alias("_gamma"))
    scored = scoreable.join(effects, "zone_hour", "inner")
    pred = F.greatest(F.exp(xb + F.col("_gamma")), F.lit(cfg.prediction_floor))
    return scored.select("*", pred.alias("q_base_pred")).drop("_gamma")


def fit_report(spark: SparkSession, model: str, converged: bool, iterations: int | None = None, aliased: list[str] = ()) -> DataFrame:
    """Whether a fit converged, and the terms it could not tell from others: one row."""
    row = (model, converged, iterations, list(aliased))
    return spark.createDataFrame([row], "model string, converged boolean, iterations int, aliased_terms array<string>")


@dataclass
class NegBinModel:
    fit: FixedEffectFit
    weekdays: list[int]  # levels with an indicator (all present levels but the first)
    base_weekday: int

    def dense_columns(self) -> list[Column]:
        cols = [F.col(c).cast("double") for c in NEGBIN_DENSE]
        return cols + [_indicator("day_of_week", d) for d in self.weekdays]


def fit_negbin(train: DataFrame, cfg: StudyConfig = DEFAULT) -> NegBinModel:
    """Fit the negative binomial with zone-by-hour fixed effects on training cells."""
    train = train.select("zone_hour", "trips", "day_of_week", *NEGBIN_DENSE).checkpoint()
    levels = _weekdays(train)
    base, rest = levels[0], levels[1:]
    dense = [(c, F.col(c).cast("double")) for c in NEGBIN_DENSE]
    dense += [(f"day_of_week={d}", _indicator("day_of_week", d)) for d in rest]
    fit = fit_fixed_effect_glm(
        train, "trips", dense, "zone_hour",
        dispersion=cfg.negbin_dispersion, penalty=0.0,
        max_iter=cfg.max_iter, tol=cfg.tol,
    )
    fit.aliased = NEGBIN_ALIASED + [t for t in fit.aliased if t not in NEGBIN_ALIASED]
    return NegBinModel(fit, rest, base)


def negbin_predict(model: NegBinModel, cells: DataFrame, unseen_hours: str = "drop") -> DataFrame:
    """``pred`` at observed features for cells with a fitted zone-hour.

    ``unseen_hours="zone_mean"`` also scores cells of a seen zone at an hour
    without training cells, with the mean effect of that zone's hours, and
    flags them in ``seen_zone_hour``.
    """
    fit = model.fit
    xb = sum((c * F.lit(float(b)) for c, b in zip(model.dense_columns(), fit.beta)), F.lit(0.0))
    effects = fit.effects.select("zone_hour", F.col("gamma").alias("_gamma"))
    if unseen_hours == "drop":
        scored = cells.join(effects, "zone_hour", "inner")
        return scored.select("*", F.exp(xb + F.col("_gamma")).alias("pred")).drop("_gamma")
    zone_means = fit.effects.select(
        F.split("zone_hour", "_").getItem(0).cast("int").alias("PULocationID"), "gamma"
    ).groupBy("PULocationID").agg(F.avg("gamma").alias("_zone_gamma"))
    scored = cells.join(effects, "zone_hour", "left").join(zone_means, "PULocationID", "inner")
    gamma = F.coalesce(F.col("_gamma"), F.col("_zone_gamma"))
    return scored.select(
        "*", F.exp(xb + gamma).alias("pred"), F.col("_gamma").isNotNull().alias("seen_zone_hour")
    ).drop("_gamma", "_zone_gamma")


def _erfc(x: Column) -> Column:
    """Complementary error function (Chebyshev fit, relative error below 1.2e-7)."""
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * F.abs(x))
    coeffs = [-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
              0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277]
    poly = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        poly = F.lit(c) + t * poly
    value = t * F.exp(-x * x + poly)
    return F.when(x >= 0, value).otherwise(F.lit(2.0) - value)


def _with_tests(df: DataFrame) -> DataFrame:
    z = F.col("estimate") / F.col("std_error")
    return df.select(
        "*",
        z.alias("z_value"),
        _erfc(F.abs(z) / F.lit(math.sqrt(2.0))).alias("p_value"),
        (F.col("estimate") - F.lit(_Z95) * F.col("std_error")).alias("ci_lower"),
        (F.col("estimate") + F.lit(_Z95) * F.col("std_error")).alias("ci_upper"),
    )


def negbin_summary(model: NegBinModel, train: DataFrame) -> DataFrame:
    """Coefficient table with standard errors, z tests and 95% intervals, and fit statistics.

    Standard errors come from the inverse information matrix: for the dense
    terms it is the inverse of the Schur complement ``A``; a zone-hour effect
    has variance ``1 / S_g + (b_g / S_g)' A^-1 (b_g / S_g)``.
    """
    fit = model.fit
    spark = fit.effects.sparkSession
    cov = fit.covariance()
    p = len(fit.terms)
    schema = T.StructType([
        T.StructField("term", T.StringType()), T.StructField("kind", T.StringType()),
        T.StructField("estimate", T.DoubleType()), T.StructField("std_error", T.DoubleType()),
        T.StructField("aliased", T.BooleanType()),
    ])
    rows = []
    for i, term in enumerate(fit.terms):
        kind = "weekday" if term.startswith("day_of_week=") else "feature"
        rows.append((term, kind, float(fit.beta[i]), float(math.sqrt(max(cov[i, i], 0.0))), False))
    for term in NEGBIN_ALIASED:
        rows.append((term, "feature", None, None, True))
    dense = spark.createDataFrame(rows, schema)
    quad = F.lit(0.0)
    for i in range(p):
        for j in range(p):
            quad = quad + F.col(f"b{i}") * F.col(f"b{j}") * F.lit(float(cov[i, j]))
    var = F.lit(1.0) / F.col("S") + quad / (F.col("S") * F.col("S"))
    effects = fit.effects.select(
        F.concat(F.lit("zone_hour="), F.col("zone_hour")).alias("term"),
        F.lit("zone_hour").alias("kind"),
        F.col("gamma").alias("estimate"),
        F.sqrt(var).alias("std_error"),
        F.lit(False).alias("aliased"),
    )
    table = _with_tests(dense.unionByName(effects))

    a = fit.dispersion
    xb = sum((c * F.lit(float(b)) for c, b in zip(model.dense_columns(), fit.beta)), F.lit(0.0))
    eff = fit.effects.select("zone_hour", F.col("gamma").alias("_gamma"))
    mu = F.exp(xb + F.col("_gamma"))
    y = F.col("trips").cast("double")
    ylogy = F.when(y > 0, y * F.log(y / mu)).otherwise(F.lit(0.0))
    dev = F.lit(2.0) * (ylogy - (y + F.lit(1.0 / a)) * F.log((F.lit(1.0) + F.lit(a) * y) / (F.lit(1.0) + F.lit(a) * mu)))
    pearson = (y - mu) * (y - mu) / (mu + F.lit(a) * mu * mu)
    # With dispersion 1 the log-gamma terms of the likelihood cancel.
    ll = y * F.log(F.lit(a) * mu / (F.lit(1.0) + F.lit(a) * mu)) - F.log1p(F.lit(a) * mu) / F.lit(a)
    stats = train.join(eff, "zone_hour").agg(
        F.sum(dev).alias("deviance"), F.sum(pearson).alias("pearson_chi2"),
        F.sum(ll).alias("log_likelihood") if a == 1.0 else F.lit(None).cast("double").alias("log_likelihood"),
        F.count(F.lit(1)).cast("double").alias("n_obs"),
    )
    n_groups = fit.effects.count()
    stats = stats.withColumn("df_model", F.lit(float(p + n_groups - 1))).withColumn(
        "df_resid", F.col("n_obs") - F.lit(float(p + n_groups))
    ).withColumn("iterations", F.lit(float(fit.iterations))).withColumn(
        "converged", F.lit(1.0 if fit.converged else 0.0)
    )
    names = ["deviance", "pearson_chi2", "log_likelihood", "n_obs", "df_model", "df_resid", "iterations", "converged"]
    stat_rows = stats.unpivot([], names, "term", "estimate").select(
        "term", F.lit("statistic").alias("kind"), "estimate",
        F.lit(None).cast("double").alias("std_error"), F.lit(False).alias("aliased"),
        *[F.lit(None).cast("double").alias(c) for c in ["z_value", "p_value", "ci_lower", "ci_upper"]],
    )
    return table.unionByName(stat_rows)
