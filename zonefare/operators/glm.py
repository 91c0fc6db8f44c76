"""Count models of cell demand with one fixed effect per zone-hour, fitted on Spark.

Both demand models have a log link, a handful of dense terms ``x`` (at most a
few dozen) and one effect ``gamma_g`` per zone-hour group ``g`` (thousands):

    ln mu = x' beta + gamma_g

They are fitted by iteratively reweighted least squares (Newton's method). The
group effects never enter a dense matrix: each Newton system is reduced to
the dense terms by a Schur complement over the groups,

    S_g = sum_g w + lam,   b_g = sum_g w x,   t_g = sum_g w z
    A   = sum w x x' + lam D - sum_g b_g b_g' / S_g
    r   = sum w x z          - sum_g b_g t_g / S_g
    A beta = r,            gamma_g = (t_g - b_g' beta) / S_g

with working weight ``w = mu / (1 + a mu)`` and response
``z = eta + (y - mu) / mu``. ``a = 0`` is Poisson and ``a > 0`` the negative
binomial with variance ``mu + a mu^2``; ``lam`` is a ridge penalty on every
term except an unpenalised intercept (``D`` marks the penalised dense terms).

One iteration is one Spark job: a per-group aggregation followed by a global
sum of the group statistics. Only the ``p x p`` matrix ``A`` and ``r`` reach the
driver, where ``beta`` is solved; ``gamma`` stays a DataFrame. The working table
is hash-partitioned by group once, so the per-group aggregation and the join of
new effects need no further shuffle. Group sums are window aggregates over
those partitions, so each step is a projection of the last (no self-join); the
table is cached between iterations and written to a reliable checkpoint every
few, so lineage stays short and a lost executor recomputes only a few steps. A step that raises the objective is
halved.
"""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonefare.session import ensure_checkpoint_dir

# Iterations between reliable checkpoints of the working table; in between it
# is cached, and a lost block is recomputed from at most this many steps.
_CHECKPOINT_EVERY = 5


@dataclass
class FixedEffectFit:
    """A fitted model: dense coefficients on the driver, group effects as a DataFrame."""

    terms: list[str]
    beta: np.ndarray
    effects: DataFrame  # columns: group, gamma, S, b0..b{p-1}
    group_col: str
    dispersion: float
    penalty: float
    converged: bool
    iterations: int
    n_rows: int
    information: np.ndarray  # Schur complement of the expected information at the solution
    objective: float
    aliased: list[str] = field(default_factory=list)

    def covariance(self) -> np.ndarray:
        return np.linalg.pinv(self.information, rcond=1e-12)

    def coefficient(self, term: str) -> float:
        return float(self.beta[self.terms.index(term)])


def _newton_weights(y: Column, eta: Column, a: float) -> tuple[Column, Column]:
    """Working weight and response of a Newton step on the log-likelihood.

    With the observed information the weight is ``mu (1 + a y) / (1 + a mu)^2``
    and the response ``eta + (y - mu)(1 + a mu) / (mu (1 + a y))``; for Poisson
    (``a = 0``) both reduce to the usual ``mu`` and ``eta + (y - mu) / mu``.
    Unlike Fisher scoring, which uses ``mu / (1 + a mu)``, Newton's method
    converges quadratically for the negative binomial's non-canonical link.
    """
    mu = F.exp(eta)
    one_ay = F.lit(1.0) + F.lit(a) * y
    one_amu = F.lit(1.0) + F.lit(a) * mu
    w = mu * one_ay / (one_amu * one_amu)
    z = eta + (y - mu) * one_amu / (mu * one_ay)
    return w, z


def _normal_equations(aug: DataFrame, xs: list[str], lam: float) -> dict:
    """Sums of the reduced Newton system over all rows, one small row per partition.

    Rows are hash-partitioned by group, so every group lies in one partition and
    its Schur terms ``b b' / S`` and ``b t / S`` are complete there. Each task
    sums its rows with NumPy over Arrow batches and emits the ``p x p`` and
    ``p`` partial sums; only those (one row per partition) reach the driver.
    """
    p = len(xs)
    cols = ["_g", "_w", "_z", "_loss", "_S", "_t", "_gamma", "_eta", "_eta_prev"] + xs + [f"_b{i}" for i in range(p)]

    def partial(batches):
        import numpy as np
        import pandas as pd

        xx = np.zeros((p, p)); xz = np.zeros(p); bb = np.zeros((p, p)); bt = np.zeros(p)
        loss = 0.0; gamma_sq = 0.0; delta = 0.0
        seen = set()
        for pdf in batches:
            if pdf.empty:
                continue
            X = pdf[xs].to_numpy(float).reshape(len(pdf), p)
            w = pdf["_w"].to_numpy(float)
            xx += (X * w[:, None]).T @ X
            xz += X.T @ (w * pdf["_z"].to_numpy(float))
            loss += float(pdf["_loss"].sum())
            delta = max(delta, float((pdf["_eta"] - pdf["_eta_prev"]).abs().max()))
            first = ~pdf["_g"].isin(seen) & ~pdf["_g"].duplicated()
            groups = pdf[first]
            seen.update(groups["_g"].tolist())
            B = groups[[f"_b{i}" for i in range(p)]].to_numpy(float).reshape(len(groups), p)
            S = groups["_S"].to_numpy(float) + lam
            bb += (B / S[:, None]).T @ B
            bt += B.T @ (groups["_t"].to_numpy(float) / S)
            gamma_sq += float((groups["_gamma"].to_numpy(float) ** 2).sum())
        yield pd.DataFrame({
            "xx": [xx.ravel().tolist()], "xz": [xz.tolist()], "bb": [bb.ravel().tolist()],
            "bt": [bt.tolist()], "loss": [loss], "gamma_sq": [gamma_sq], "delta": [delta],
        })

    schema = ("xx array<double>, xz array<double>, bb array<double>, bt array<double>, "
              "loss double, gamma_sq double, delta double")
    parts = aug.select(*cols).mapInPandas(partial, schema).collect()
    out = {
        "xx": np.zeros((p, p)), "xz": np.zeros(p), "bb": np.zeros((p, p)), "bt": np.zeros(p),
        "loss": 0.0, "gamma_sq": 0.0, "delta": 0.0,
    }
    for part in parts:
        out["xx"] += np.array(part["xx"]).reshape(p, p)
        out["bb"] += np.array(part["bb"]).reshape(p, p)
        out["xz"] += np.array(part["xz"])
        out["bt"] += np.array(part["bt"])
        out["loss"] += part["loss"]
        out["gamma_sq"] += part["gamma_sq"]
        out["delta"] = max(out["delta"], part["delta"])
    return out


def _loss(y: Column, eta: Column, a: float) -> Column:
    """Per-row negative log-likelihood, up to terms free of the parameters."""
    mu = F.exp(eta)
    if a == 0:
        return mu - y * eta
    return -y * (F.lit(math.log(a)) + eta - F.log1p(F.lit(a) * mu)) + F.log1p(F.lit(a) * mu) / F.lit(a)


def fit_fixed_effect_glm(
    df: DataFrame,
    y: str,
    dense: list[tuple[str, Column]],
    group: str,
    dispersion: float = 0.0,
    penalty: float = 0.0,
    penalized: list[bool] | None = None,
    max_iter: int = 100,
    tol: float = 1e-9,
    init_eta: Column | None = None,
) -> FixedEffectFit:
    """Fit ``ln mu = x' beta + gamma_group`` by IRLS; see the module doc.

    ``dense`` lists (term name, column expression) over ``df``; ``penalized``
    marks terms under the ridge penalty ``penalty`` (all by default). The
    group effects are always penalised with ``penalty``.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    p = len(dense)
    a = float(dispersion)
    lam = float(penalty)
    pen = np.array(penalized if penalized is not None else [True] * p, dtype=float)
    xs = [f"_x{i}" for i in range(p)]

    design = df.select(
        F.col(group).alias("_g"),
        F.col(y).cast("double").alias("_y"),
        *[expr.cast("double").alias(xs[i]) for i, (_, expr) in enumerate(dense)],
    )
    stats = design.agg(F.count(F.lit(1)).alias("n"), F.avg("_y").alias("ybar")).first()
    n_rows = int(stats["n"])
    if n_rows == 0:
        raise ValueError("no training rows to fit")
    eta0 = init_eta if init_eta is not None else F.log((F.col("_y") + F.lit(float(stats["ybar"]))) / 2.0)
    # Hash-partition the working rows by group once: every per-group aggregation
    # and the join of the new effects then run without another shuffle.
    parts = max(1, spark.sparkContext.defaultParallelism)
    cur = (
        design.repartition(parts, "_g")
        .withColumn("_eta", eta0).withColumn("_eta_prev", F.col("_eta"))
        .checkpoint()
    )
    cached = [cur]

    beta = np.zeros(p)
    beta_prev = beta.copy()
    obj_prev = math.inf
    converged = False
    halvings = 0
    it = 0
    A = np.zeros((p, p))
    obj = math.inf
    pairs = [(i, j) for i in range(p) for j in range(i, p)]
    by_group = Window.partitionBy("_g")
    for it in range(1, max_iter + 1):
        yv, eta = F.col("_y"), F.col("_eta")
        w, z = _newton_weights(yv, eta, a)
        xb = sum((F.col(xs[i]) * F.lit(float(beta[i])) for i in range(p)), F.lit(0.0))
        # Group sums ride along on every row (a window over the group-partitioned
        # rows), so the next linear predictor is a projection: no join, and the
        # lineage grows by one step per iteration.
        aug = cur.select(
            "_g", "_y", *xs, "_eta", "_eta_prev",
            w.alias("_w"), z.alias("_z"), _loss(yv, eta, a).alias("_loss"),
            F.sum(w).over(by_group).alias("_S"),
            F.sum(w * z).over(by_group).alias("_t"),
            F.count(F.lit(1)).over(by_group).alias("_ng"),
            F.avg(eta - xb).over(by_group).alias("_gamma"),
            *[F.sum(w * F.col(xs[i])).over(by_group).alias(f"_b{i}") for i in range(p)],
        ).persist()
        cached.append(aug)

        S = F.col("_S") + F.lit(lam)
        row = _normal_equations(aug, xs, lam)

        obj = (row["loss"] + 0.5 * lam * (float(np.sum(pen * beta * beta)) + (row["gamma_sq"] or 0.0))) / n_rows
        if obj > obj_prev + 1e-13 * max(1.0, abs(obj_prev)) and halvings < 40:
            # The last step overshot: go halfway back and re-evaluate.
            halvings += 1
            beta = (beta + beta_prev) / 2.0
            cur = cur.withColumn("_eta", (F.col("_eta") + F.col("_eta_prev")) / 2.0)
            continue
        halvings = 0

        A = row["xx"] - row["bb"]
        r = row["xz"] - row["bt"]
        A_pen = A + lam * np.diag(pen)
        if it > 1 and (row["delta"] or 0.0) < tol:
            converged = True
            break

        beta_new = np.linalg.lstsq(A_pen, r, rcond=1e-12)[0] if p else np.zeros(0)
        bx = sum((F.col(f"_b{i}") * F.lit(float(beta_new[i])) for i in range(p)), F.lit(0.0))
        xb_new = sum((F.col(xs[i]) * F.lit(float(beta_new[i])) for i in range(p)), F.lit(0.0))
        nxt = aug.select(
            "_g", "_y", *xs, F.col("_eta").alias("_eta_prev"), (xb_new + (F.col("_t") - bx) / S).alias("_eta")
        )
        if it % _CHECKPOINT_EVERY == 0:
            nxt = nxt.checkpoint()
            for old in cached:
                old.unpersist()
            cached = []
        cur = nxt
        beta_prev, beta = beta, beta_new
        # The starting point is not a model fit, so the first fit is never compared with it.
        obj_prev = obj if it > 1 else math.inf

    if not converged:
        warnings.warn(f"IRLS did not converge in {max_iter} iterations", RuntimeWarning)

    # Effects and their group statistics at the final parameters, with the
    # expected (Fisher) weights that the standard errors use.
    eta = F.col("_eta")
    mu = F.exp(eta)
    w = mu / (F.lit(1.0) + F.lit(a) * mu)
    xb = sum((F.col(xs[i]) * F.lit(float(beta[i])) for i in range(p)), F.lit(0.0))
    effects = cur.groupBy("_g").agg(
        F.avg(eta - xb).alias("gamma"),
        (F.sum(w) + F.lit(lam)).alias("S"),
        *[F.sum(w * F.col(xs[i])).alias(f"b{i}") for i in range(p)],
    ).withColumnRenamed("_g", group).checkpoint()
    info = A
    if a != 0 and p:
        rows_xx = cur.agg(*[F.sum(w * F.col(xs[i]) * F.col(xs[j])).alias(f"xx{i}_{j}") for i, j in pairs]).first()
        groups_bb = effects.agg(
            *[F.sum(F.col(f"b{i}") * F.col(f"b{j}") / F.col("S")).alias(f"bb{i}_{j}") for i, j in pairs]
        ).first()
        info = np.zeros((p, p))
        for i, j in pairs:
            info[i, j] = info[j, i] = rows_xx[f"xx{i}_{j}"] - groups_bb[f"bb{i}_{j}"]
    for old in cached:
        old.unpersist()

    aliased = [dense[i][0] for i in range(p) if A[i, i] <= 1e-12 * max(1.0, float(np.max(np.abs(np.diag(A)))))]
    return FixedEffectFit(
        terms=[name for name, _ in dense],
        beta=beta,
        effects=effects,
        group_col=group,
        dispersion=a,
        penalty=lam,
        converged=converged,
        iterations=it,
        n_rows=n_rows,
        information=info + lam * np.diag(pen),
        objective=obj,
        aliased=aliased,
    )


def linear_predictor(fit: FixedEffectFit, df: DataFrame, dense: list[Column], how: str = "inner") -> DataFrame:
    """``df`` with ``_eta = x' beta + gamma_group`` (group effects joined by key)."""
    xb = sum((c.cast("double") * F.lit(float(b)) for c, b in zip(dense, fit.beta)), F.lit(0.0))
    effects = fit.effects.select(fit.group_col, F.col("gamma").alias("_gamma"))
    return df.join(effects, fit.group_col, how).withColumn("_eta", xb + F.col("_gamma"))
