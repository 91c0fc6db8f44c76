"""How sure the estimated uplift of a price policy is, given the days that happened to be observed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRAWS = 4000  # places the ends within 0.3 percentage points of their quantiles in 2 of 3 cases


def uplift_interval(revenue: DataFrame, draws: int = DRAWS, seed: int = 11) -> DataFrame:
    """Uplift of recommended cells in percent with a 95% bootstrap interval: a row for each zone, and one with a null zone for all.

    Whole dates are drawn, with replacement, as the cells of a day are alike. Cells are first summed per zone and date; a draw then
    only weights these sums, with the same weights for every zone and in every run. Draws without cells of a zone do not
    count for it.
    """
    cells = revenue.where("recommend_flag = 1").groupBy("PULocationID", F.to_date("pickup_hour").alias("date")).agg(
        F.count("*").alias("cells"), F.sum("baseline_revenue").alias("base"), F.sum("worst_case_revenue_at_factor").alias("worst")
    )
    city = cells.groupBy(F.lit(None).cast("int").alias("PULocationID"), "date").agg(*[F.sum(name).alias(name) for name in ("cells", "base", "worst")])
    dates = sorted(row["date"] for row in city.select("date").collect())  # the days of the study
    weights = np.random.default_rng(seed).multinomial(len(dates), np.full(len(dates), 1 / max(len(dates), 1)), size=draws) if dates else None
    shared = revenue.sparkSession.sparkContext.broadcast((dates, weights))  # draws x days

    def interval(rows: pd.DataFrame) -> pd.DataFrame:
        days, weight = shared.value
        own = weight[:, np.searchsorted(np.array(days, dtype="datetime64[D]"), rows["date"].to_numpy().astype("datetime64[D]"))]
        base = own @ rows["base"].to_numpy()
        drawn = 100 * ((own @ rows["worst"].to_numpy())[own.any(axis=1)] / base[own.any(axis=1)] - 1)
        low, high = np.quantile(drawn, [0.025, 0.975])
        uplift = 100 * (rows["worst"].sum() / rows["base"].sum() - 1)
        return pd.DataFrame([(rows["PULocationID"].iloc[0], rows["cells"].sum(), uplift, low, high)], columns=["PULocationID", "cells", "uplift_pct", "lower_pct", "upper_pct"])

    return cells.unionByName(city).groupBy("PULocationID").applyInPandas(
        interval, "PULocationID int, cells long, uplift_pct double, lower_pct double, upper_pct double"
    )
