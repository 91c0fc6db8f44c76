"""Passages that repeat across documents, found with a sparse suffix array.

Of all word suffixes only those are kept that begin at a minimiser: a position
whose run of ``seed`` words has the smallest hash among all runs of a window. The
choice depends on the words alone, so two copies of a passage of ``least`` words keep
the same positions. Suffixes that begin with a run that occurs once are dropped. The
others are sorted, and each is compared with its neighbours: how many words they share
to the right and, from the same place, to the left.

Neighbours are all the copies only of a seed that stands in few places. Two texts that share
a passage with a common ending can sort far apart among the other copies of the ending. For
seeds in more places every passage of ``least`` words whose smallest hash is the seed's gets a
key of its own, and those whose key another document has are repeated. So no copy is missed.

Rows at the ends of tasks meet in a second, small comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonefare.session import stored
from zonefare.llm.words import Slice, mix, run_keys, slices, split_words

_LAST = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class Passages:
    """A repeated passage has at least ``least`` words; ``neighbours`` on either side are compared where these are all copies."""

    least: int = 50
    seed: int = 8
    neighbours: int = 3

    @property
    def window(self) -> int:
        return self.least - self.seed + 1

    @property
    def reach(self) -> int:
        return self.least  # words kept on each side; longer passages have several positions


def repeated_passages(docs: DataFrame, passages: Passages = Passages()) -> DataFrame:
    """Passages of ``text`` that another document has too, by ``doc_id`` (unique integer).

    Returns ``doc_id``, ``start_word``, ``end_word`` (exclusive) and ``n_words``; overlapping finds are one passage.
    Words are separated by ASCII white space and compared without case (A-Z). Repeats within
    one document do not count. Null, empty and short texts have no passages.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    seeds = stored(texts.mapInArrow(lambda b: _seeds(b, passages), "seed long, doc_id long, places long"), "seeds")
    known = seeds.groupBy("seed").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), (F.sum("places") > passages.neighbours + 1).alias("common")
    ).where("low < high")
    wanted = seeds.join(known.select("seed", "common"), "seed").groupBy("doc_id").agg(
        F.collect_set(F.when(~F.col("common"), F.col("seed"))).alias("seeds"), F.collect_set(F.when(F.col("common"), F.col("seed"))).alias("common")
    )
    columns = "seed long, right binary, left binary, doc_id long, place int"
    rows = stored(texts.join(wanted, "doc_id").mapInArrow(lambda b: _suffixes(b, passages), columns), "suffixes")
    suffixes, whole = rows.where("right is not null"), rows.where("right is null").select("seed", "doc_id", "place")
    repeated = whole.groupBy("seed").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    repeated = stored(repeated.select("seed"), "repeated")  # read from files, so that a join can split a key with many rows
    whole = whole.join(repeated, "seed").select("doc_id", F.col("place").alias("start"), (F.col("place") + passages.least).alias("end"))
    order = ["seed", "right", "left", "doc_id", "place"]
    found = stored(
        suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(lambda b: _compare(b, passages, True), f"{columns}, start int, end int"),
        "matches",
    )
    ends = found.where("start is null").select(*order).distinct().coalesce(1).sortWithinPartitions(*order)  # a few rows of each task
    met = ends.mapInArrow(lambda b: _compare(b, passages, False), f"{columns}, start int, end int")
    spans = found.where("start is not null").select("doc_id", "start", "end").union(met.select("doc_id", "start", "end")).union(whole).distinct()
    earlier = Window.partitionBy("doc_id").orderBy("start", "end")
    spans = spans.withColumn("reached", F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1)))
    spans = spans.withColumn("passage", F.sum((F.coalesce("reached", F.lit(-1)) < F.col("start")).cast("int")).over(earlier))
    return (
        spans.groupBy("doc_id", "passage").agg(F.min("start").alias("start_word"), F.max("end").alias("end_word"))
        .select("doc_id", "start_word", "end_word", (F.col("end_word") - F.col("start_word")).alias("n_words"))
    )


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Keys of pairs of keys, in order."""
    return mix(mix(first) + second)


def _slide(values: np.ndarray, size: int, pick: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Smallest or largest of each ``size`` consecutive values, or a key of them, as ``pick`` does for two."""
    done = 1
    while done * 2 <= size:
        values = pick(values[:-done], values[done:])
        done *= 2
    rest = size - done
    return pick(values[:-rest], values[rest:]) if rest else values


def _minimisers(part: Slice, passages: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Chosen word positions of the slice and the keys of their runs; row and key of all words; the smallest key of the passage from each word, or 0."""
    words = split_words(part)
    keys, window = run_keys(words.key, passages.seed), passages.window
    none = np.zeros(0, dtype=np.int64)
    if len(keys) < window:
        return none, none.astype(np.uint64), words.row, words.key, none.astype(np.uint64)
    least = _slide(keys, window, np.minimum)
    inside = words.row[: len(least)] == words.row[passages.least - 1 :]
    least[~inside] = 0
    around = np.zeros(len(least) + 2 * (window - 1), dtype=np.uint64)
    around[window - 1 : window - 1 + len(least)] = least
    chosen = np.flatnonzero((_slide(around, window, np.maximum) == keys) & (keys > 0))
    return chosen, keys[chosen], words.row, words.key, least


def _seeds(batches: Iterator[pa.RecordBatch], passages: Passages) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for part in slices(batch.column(1)):
            place, key, row, *_ = _minimisers(part, passages)
            if len(place):
                both, places = np.unique(np.stack([row[place], key.view(np.int64)]), axis=1, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(both[1]), pa.array(ids[part.first_row + both[0]]), pa.array(places)], ["seed", "doc_id", "places"]
                )


def _suffixes(batches: Iterator[pa.RecordBatch], passages: Passages) -> Iterator[pa.RecordBatch]:
    """The words after and before each wanted position, as two bytes each; the words before run backwards.

    For common seeds, the key and the first word of each passage that they stand for, without ``right`` and ``left``.
    """
    reach = passages.reach
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for part in slices(batch.column(1)):
            place, key, row, words, least = _minimisers(part, passages)
            listed, common = (batch.column(n).slice(part.first_row, len(part.offsets) - 1).flatten().to_numpy() for n in (2, 3))
            start = np.flatnonzero(np.isin(least.view(np.int64), common) & (least > 0))
            if len(start):
                whole = _slide(words, passages.least, _joined)[start]
                none = pa.nulls(len(start), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(whole.view(np.int64)), none, none, pa.array(ids[part.first_row + row[start]]),
                     pa.array((start - np.searchsorted(row, row[start])).astype(np.int32))],
                    ["seed", "right", "left", "doc_id", "place"],
                )
            kept = np.isin(key.view(np.int64), listed) if len(listed) else np.zeros(len(place), dtype=bool)
            place, key = place[kept], key[kept]
            short = (words >> np.uint64(48)).astype(">u2")
            short[short == 0] = 1  # zero stands for the end of a text
            padded = np.concatenate([np.zeros(reach, ">u2"), short, np.zeros(reach + passages.seed, ">u2")])
            rows = np.concatenate([np.full(reach, -1), row, np.full(reach + passages.seed, -1)])
            sides = []
            for steps in (passages.seed + np.arange(reach), -1 - np.arange(reach)):
                at = place[:, None] + reach + steps
                side = np.where(rows[at] == row[place][:, None], padded[at], 0).astype(">u2")
                sides.append(pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * reach), len(place), [None, pa.py_buffer(side.tobytes())]).cast(pa.binary()))
            first = np.searchsorted(row, row[place])
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), *sides, pa.array(ids[part.first_row + row[place]]), pa.array((place - first).astype(np.int32))],
                ["seed", "right", "left", "doc_id", "place"],
            )


def _shared(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Words that paired rows have in common from the start."""
    same = (first == second) & (first != 0)
    return np.where(same.all(axis=1), first.shape[1], same.argmin(axis=1))


def _neighbours(seed: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of near rows from different documents; repeats within a document are stepped over."""
    rows = np.arange(len(ids))
    new = np.r_[True, (ids[1:] != ids[:-1]) | (seed[1:] != seed[:-1])]
    runs = np.flatnonzero(new)
    own = np.cumsum(new) - 1
    ends = np.r_[runs[1:], len(ids)][own]
    first = np.concatenate([*(rows[:-apart] for apart in range(1, most + 1)), rows, runs[own] - 1])
    second = np.concatenate([*(rows[apart:] for apart in range(1, most + 1)), ends, rows])
    inside = (first >= 0) & (second < len(ids))
    first, second = first[inside], second[inside]
    apart = (seed[first] == seed[second]) & (ids[first] != ids[second])
    pairs = np.unique(np.stack([first[apart], second[apart]]), axis=1)
    return pairs[0], pairs[1]


def _compare(batches: Iterator[pa.RecordBatch], passages: Passages, report_ends: bool) -> Iterator[pa.RecordBatch]:
    """Long enough matches of neighbours in sorted rows; with ``report_ends``, also the first and last rows, without a match."""
    held: pa.Table | None = None
    first = True
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not len(table):
            continue
        if report_ends and first:
            yield from _rows(table.slice(0, passages.neighbours))
        first = False
        table = table if held is None else pa.concat_tables([held, table])
        yield from _matches(table, 0 if held is None else len(held), passages)
        ids = table.column("doc_id").to_numpy()
        other = np.flatnonzero(ids != ids[-1])  # keep the last document's rows and the one before them
        held = table.slice(max(0, min(len(table) - passages.neighbours, other[-1] if len(other) else 0)))
    if report_ends and held is not None:
        yield from _rows(held.slice(max(0, len(held) - passages.neighbours)))


def _rows(table: pa.Table) -> Iterator[pa.RecordBatch]:
    none = pa.nulls(len(table), pa.int32())
    yield from pa.Table.from_arrays([*table.columns, none, none], [*table.column_names, "start", "end"]).combine_chunks().to_batches()


def _matches(table: pa.Table, old: int, passages: Passages) -> Iterator[pa.RecordBatch]:
    table = table.combine_chunks()
    seed, ids, place = (table.column(name).to_numpy() for name in ("seed", "doc_id", "place"))
    right, left = (
        np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=">u2").reshape(len(table), -1) for name in ("right", "left")
    )
    first, second = _neighbours(seed, ids, passages.neighbours)
    fresh = second >= old
    first, second = first[fresh], second[fresh]
    for low in range(0, len(first), 50_000):
        one, two = first[low : low + 50_000], second[low : low + 50_000]
        after, before = _shared(right[one], right[two]), _shared(left[one], left[two])
        enough = after + before + passages.seed >= passages.least
        after, before = after[enough], before[enough]
        for row in (one[enough], two[enough]):
            chosen = table.select(["seed", "doc_id", "place"]).take(pa.array(row))
            empty = pa.array([None] * len(row), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [chosen.column("seed").combine_chunks(), empty, empty, chosen.column("doc_id").combine_chunks(), chosen.column("place").combine_chunks(),
                 pa.array((place[row] - before).astype(np.int32)), pa.array((place[row] + passages.seed + after).astype(np.int32))],
                ["seed", "right", "left", "doc_id", "place", "start", "end"],
            )
