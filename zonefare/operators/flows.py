"""Where taxis end up after many trips in a row."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRIP_SHARE = 0.85  # of moves that follow a trip; others lead anywhere


def zone_flow_ranking(clean: DataFrame, trip_share: float = TRIP_SHARE, tolerance: float = 1e-9, rounds: int = 1000) -> tuple[DataFrame, bool, int]:
    """Zones by the share of moves that end there in the long run; also whether that settled, and after how many rounds.

    Trips are counted by pickup and drop-off zone. That table has a row for each pair of zones at most, whatever the number of
    trips, and power iteration over its rows runs on the driver. Where no trip starts, a taxi moves to any zone.
    """
    spark = clean.sparkSession
    known = clean.where("DOLocationID is not null")
    flows = known.groupBy(F.col("PULocationID").cast("int"), F.col("DOLocationID").cast("int")).count().toPandas()  # pairs of zones
    start, end, trips = flows.to_numpy(dtype=np.int64).T if len(flows) else np.zeros((3, 0), dtype=np.int64)
    zones, place = np.unique(np.r_[start, end], return_inverse=True)
    start, end = place[: len(start)], place[len(start) :]
    leaving, arriving = (np.bincount(side, weights=trips, minlength=len(zones)) for side in (start, end))
    share, settled, turn = np.full(len(zones), 1 / max(len(zones), 1)), not len(zones), 0
    while not settled and turn < rounds:
        moved = trip_share * np.bincount(end, weights=share[start] * trips / leaving[start], minlength=len(zones))
        moved += (1 - moved.sum()) / len(zones)  # all other moves, and those from zones without pickups
        settled, share, turn = bool(np.abs(moved / share - 1).max() < tolerance), moved, turn + 1
    rank = np.empty(len(zones), dtype=np.int64)
    rank[np.argsort(-share, kind="stable")] = np.arange(1, len(zones) + 1)
    rows = list(zip(zones.tolist(), leaving.astype(int).tolist(), arriving.astype(int).tolist(), share.tolist(), rank.tolist(), strict=True))
    return spark.createDataFrame(rows, "LocationID int, pickups long, dropoffs long, taxi_share double, flow_rank int"), settled, turn
