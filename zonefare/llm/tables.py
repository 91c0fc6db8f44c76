"""Connected components of links, with every step kept where all executors can read it, and marks of frequent keys."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonefare.session import stored

MARKS = 1 << 27  # bits of a bitmap, 16 MB
_PARTS = 512  # of a bitmap, each counted on its own
_PLACE_BITS = 18  # of a place within its part
OCCURRENCES = "part int, places array<int>"  # what occurrences() gives


def occurrences(keys: np.ndarray, least: int) -> pa.RecordBatch:
    """64-bit ``keys``, repeated as often as they occur, as a row for each part of a bitmap; of each, ``least`` are enough.

    A key takes four bytes: its place within the part and 14 bits that tell keys of one place apart.
    """
    part, place = (keys >> np.uint64(_PLACE_BITS)) % np.uint64(_PARTS), keys % np.uint64(1 << _PLACE_BITS)
    apart = keys // np.uint64(MARKS) % np.uint64(1 << 32 - _PLACE_BITS)
    found = np.sort((part << np.uint64(32)) | (apart << np.uint64(_PLACE_BITS)) | place)
    found = found[np.r_[np.ones(min(least, len(found)), dtype=bool), found[least:] != found[:-least]]]
    counts = np.bincount((found >> np.uint64(32)).astype(np.int64), minlength=_PARTS)
    used = np.flatnonzero(counts)
    places = pa.ListArray.from_arrays(np.r_[0, np.cumsum(counts[used])].astype(np.int32), pa.array(found.astype(np.uint32).view(np.int32)))
    return pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), places], ["part", "places"])


def frequency_marks(found: DataFrame, least: int) -> np.ndarray:
    """A bitmap, as bytes, with a mark for each key that occurs ``least`` times or more in the ``occurrences`` found.

    Its size is fixed. Keys may share a place, so a rare one can look frequent, never the reverse.
    """
    marks = np.zeros((_PARTS, MARKS // _PARTS // 8), dtype=np.uint8)
    for part, bits in found.groupBy("part").applyInArrow(lambda table: _marks_of_part(table, least), "part int, bits binary").collect():  # 16 MB
        marks[part] = np.frombuffer(bits, dtype=np.uint8)
    return marks.ravel()


def _marks_of_part(table: pa.Table, least: int) -> pa.Table:
    places = np.sort(pa.concat_arrays([chunk.flatten() for chunk in table.column("places").chunks]).to_numpy().view(np.uint32))
    last = places[least - 1 :]
    bits = np.zeros(1 << _PLACE_BITS, dtype=bool)
    bits[last[last == places[: len(last)]] % np.uint32(1 << _PLACE_BITS)] = True
    return pa.table({"part": table.column("part")[:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})


def is_marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each of the 64-bit ``keys`` has a mark."""
    slot = keys & np.uint64(MARKS - 1)
    return (marks[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def connected_components(links: DataFrame) -> DataFrame:
    """Label linked nodes with the smallest node that they reach.

    ``links`` has two integer columns, in any order and with repeats. Returns
    ``node`` and ``component`` for every node except the smallest of each
    component. Large-star and small-star steps alternate: each moves links to the
    smallest neighbour, so long chains shrink by a factor and no node's
    neighbours are gathered in one task.
    """
    first, second = (F.col(f"`{name}`") for name in links.columns)
    edges = (
        links.where(first != second)
        .select(F.greatest(first, second).alias("node"), F.least(first, second).alias("component"))
        .distinct()
    )
    edges, before = stored(edges, "links"), None
    while True:
        state = edges.agg(
            F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))
        ).first()
        if state == before:
            return edges
        before = state
        both = edges.union(edges.select("component", "node")).toDF("node", "other")
        low = both.groupBy("node").agg(F.min("other").alias("low"))
        large = (
            both.where("other > node")
            .join(low, "node")
            .select(F.col("other").alias("node"), F.least("node", "low").alias("component"))
            .distinct()
        )
        low = large.groupBy("node").agg(F.min("component").alias("low"))
        small = (
            large.join(low, "node")
            .where("component > low")
            .select(F.col("component").alias("node"), F.col("low").alias("component"))
            .union(low)
            .distinct()
        )
        edges = stored(small, "links")
