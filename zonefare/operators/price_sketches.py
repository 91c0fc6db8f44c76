"""Small price summaries per zone and day, from which the typical prices of any period follow.

A summary is a KLL sketch: it keeps a few thousand prices at most, whatever the number of trips, and
sketches of several days merge into one of the same accuracy. The rank of an answer is off by
less than 0.3% of the trips, and not at all for up to some thousand trips.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCURACY = 2000  # the sketch's k


def daily_price_sketches(valid: DataFrame) -> DataFrame:
    """``date``, ``PULocationID``, number of ``trips`` and the ``prices`` sketch of their fare per mile."""
    return valid.where("fare_per_mile is not null").groupBy(F.to_date("tpep_pickup_datetime").alias("date"), "PULocationID").agg(
        F.count("*").alias("trips"), F.kll_sketch_agg_double("fare_per_mile", ACCURACY).alias("prices")
    )


def typical_prices(sketches: DataFrame, first: date, last: date) -> DataFrame:
    """Per zone with trips from ``first`` to ``last``, both included: their number and the 5%, 50% and 95% quantiles of price."""
    merged = sketches.where(F.col("date").between(first, last)).groupBy("PULocationID").agg(
        F.sum("trips").alias("trips"), F.kll_merge_agg_double("prices", ACCURACY).alias("prices")
    )
    quantile = lambda share: F.kll_sketch_get_quantile_double("prices", F.lit(share))
    return merged.select("PULocationID", "trips", *[quantile(share).alias(name) for name, share in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95))])
