"""When demand was unusual: spells of busy hours, and dates on which a zone's share of the city moved."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonefare.config import DEFAULT, StudyConfig


def surge_spells(panel: DataFrame, cfg: StudyConfig = DEFAULT, busy: float = 1.5) -> DataFrame:
    """Longest runs of consecutive busy hours of each zone, across midnight and month ends.

    An hour is busy with ``busy`` times the zone's mean trips over all hours of the study, hours without trips included. Within a
    spell the hour's number less its place among the busy hours stays the same, which tells spells apart.
    """
    hours = (cfg.window_end - cfg.window_start) / timedelta(hours=1)
    zone = Window.partitionBy("PULocationID")
    rows = panel.withColumn("total", F.sum("trips").over(zone)).where(F.col("trips") * hours >= busy * F.col("total"))
    rows = rows.withColumn("spell", hour_number(F.col("pickup_hour")) - F.row_number().over(zone.orderBy("pickup_hour")))
    return rows.groupBy("PULocationID", "spell").agg(
        F.min("pickup_hour").alias("spell_start"), F.count("*").cast("int").alias("spell_hours"), F.sum("trips").alias("trips"),
        F.max("trips").alias("peak_trips"), (F.sum(F.col("avg_fare_per_mile") * F.col("trips")) / F.sum("trips")).alias("avg_fare_per_mile"),
    ).drop("spell")


def hour_number(hour: Column) -> Column:
    """Hours since 1970 of a naive timestamp, whatever the session's time zone."""
    return F.datediff(hour.cast("date"), F.lit("1970-01-01").cast("date")) * 24 + F.hour(hour)


def demand_change_points(clean: DataFrame, cfg: StudyConfig = DEFAULT, shortest: int = 7) -> DataFrame:
    """Runs of at least ``shortest`` dates in which a zone's share of all trips stayed at one level.

    Trips are counted per zone and date; the rest works on one row for each date. Among all ways to split the period, the one
    with the lowest cost is found by dynamic programming: a run costs the negative log-likelihood of its trips at its own
    share, and each change a penalty that grows with how much the zone varies from day to day. Equally good splits go
    to the earliest changes.
    """
    first, days = cfg.window_start.date(), (cfg.window_end - cfg.window_start).days
    daily = clean.groupBy("PULocationID", F.to_date("pickup_datetime").alias("date")).agg(F.count("*").alias("trips"))
    city = {row["date"]: row["trips"] for row in daily.groupBy("date").agg(F.sum("trips").alias("trips")).collect()}  # the days of the study
    everywhere = np.array([city.get(first + timedelta(days=n), 0) for n in range(days)], dtype=float)

    def runs(rows: pd.DataFrame) -> pd.DataFrame:
        own = np.zeros(days)
        own[[(day - first).days for day in rows["date"]]] = rows["trips"]
        found = cheapest_split(own, everywhere, shortest)
        sums = [(own[a:b].sum(), everywhere[a:b].sum()) for a, b in found]
        return pd.DataFrame({
            "PULocationID": rows["PULocationID"].iloc[0], "first_date": [first + timedelta(days=a) for a, _ in found],
            "last_date": [first + timedelta(days=b - 1) for _, b in found], "trips": [int(y) for y, _ in sums],
            "city_share": [y / m if m else None for y, m in sums],
        })

    return daily.groupBy("PULocationID").applyInPandas(
        runs, "PULocationID int, first_date date, last_date date, trips long, city_share double"
    )


def cheapest_split(own: np.ndarray, everywhere: np.ndarray, shortest: int) -> list[tuple[int, int]]:
    """Ranges (end excluded) of the cheapest split of a zone's daily trips against those of the whole city."""
    days, share = len(own), own.sum() / everywhere.sum()
    open_days = everywhere > 0
    expected = share * everywhere[open_days]
    change = max(1.0, float(np.mean((own[open_days] - expected) ** 2 / expected))) * np.log(days)
    total, city = np.r_[0, np.cumsum(own)], np.r_[0, np.cumsum(everywhere)]

    def cost(start: int, end: int) -> float:
        trips = total[end] - total[start]
        return -trips * np.log(trips / (city[end] - city[start])) if trips else 0.0

    rest = np.full(days + 1, np.inf)  # the lowest cost of all dates from this one on
    rest[days] = -change  # the last run ends without a change
    for start in range(days - shortest, -1, -1):
        rest[start] = min(cost(start, end) + change + rest[end] for end in range(start + shortest, days + 1))
    found, start, spent = [], 0, 0.0
    while start < days:  # the earliest next change that still leads to the lowest cost
        end = next(end for end in range(start + shortest, days + 1) if spent + cost(start, end) + change + rest[end] <= rest[0] + 1e-6)
        spent += cost(start, end) + change
        found.append((start, end))
        start = end
    return found
