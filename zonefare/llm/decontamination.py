"""Find documents that contain benchmark items, also with their passages in another order.

Greedy string tiling compares a document with an item: shared runs of ``min_match``
words, found by their Karp-Rabin keys, grow to maximal matches; the longest match
that overlaps no earlier one is marked, again and again, until none is left.
The share of the item's words that end up marked is its coverage. Since each match
counts wherever it stands, moving an item's sentences about does not hide it.

The benchmark is the query set. It is handed to the tasks in blocks of bounded size,
and every document is compared with every block.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonefare.llm.words import PUNCTUATION, Words, ragged, run_keys, slices, split_words

BLOCK_BYTES = 16_000_000  # of benchmark text that a task holds at once


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_match: int = 4, coverage: float = 0.5) -> DataFrame:
    """Documents and the items they contain.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. Words are
    compared without case (A-Z) and punctuation. Returns ``doc_id``, ``item_id``, ``coverage``,
    ``item_words`` and ``tiles`` (word positions in document and item, and length), for each pair
    with at least the given coverage. Null or empty texts, and items of fewer than ``min_match``
    words, which would match by chance, give no rows. Repeated items each give their own.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where("text <> ''")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES) or 1
    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}, "
        "coverage double, item_words int, tiles array<struct<doc_word:int,item_word:int,words:int>>"
    )
    found = []
    for number in range(blocks):
        block = spark.sparkContext.broadcast(
            items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).toArrow()
        )
        found.append(
            docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
                lambda batches, block=block: _leaks(batches, block.value, min_match, coverage), schema
            )
        )
    return reduce(DataFrame.union, found)


class _Items:
    """Words of the benchmark items and the keys of their runs, sorted."""

    def __init__(self, table: pa.Table, min_match: int) -> None:
        self.ids = table.column("item_id").combine_chunks()
        parts = []
        for part in slices(table.column("text")):
            words = split_words(part, gaps=PUNCTUATION)
            parts.append((words.row + part.first_row, words.key))
        self.row = np.concatenate([p[0] for p in parts]) if parts else np.zeros(0, dtype=np.int64)
        key = np.concatenate([p[1] for p in parts]) if parts else np.zeros(0, dtype=np.uint64)
        self.words = np.bincount(self.row, minlength=len(self.ids))
        self.first = np.cumsum(self.words) - self.words
        place, keys = _runs(self.row, key, min_match)
        order = np.argsort(keys, kind="stable")
        self.place, self.keys = place[order], keys[order]


def _runs(row: np.ndarray, key: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    keys = run_keys(key, length)
    whole = np.flatnonzero(row[: len(keys)] == row[length - 1 :]) if len(keys) else np.zeros(0, dtype=np.int64)
    return whole, keys[whole]


def _seeds(words: Words, items: _Items, min_match: int, coverage: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shared runs as (document word, item word), only of pairs with enough of them, and where pairs begin."""
    place, keys = _runs(words.row, words.key, min_match)
    low = np.searchsorted(items.keys, keys, side="left")
    count = np.searchsorted(items.keys, keys, side="right") - low
    doc_word = np.repeat(place, count)
    item_word = items.place[ragged(low, count)]
    row, item = words.row[doc_word], items.row[item_word]
    order = np.lexsort((item_word, item, row))
    doc_word, item_word, row, item = doc_word[order], item_word[order], row[order], item[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1])
    other = new.copy()
    other[1:] |= item_word[1:] != item_word[:-1]
    pair = np.cumsum(new) - 1
    first = np.flatnonzero(new)
    needed = np.ceil(coverage * items.words[item[first]] / min_match)  # fewer runs cannot cover so much
    enough = (np.bincount(pair, weights=other, minlength=len(first)) >= needed)[pair]
    return doc_word[enough], item_word[enough], np.flatnonzero(np.r_[new[enough], True])


def _tile(doc_word: np.ndarray, item_word: np.ndarray, min_match: int) -> list[tuple[int, int, int]]:
    """Longest matches first, none over another; equal lengths by place in the document."""
    order = np.lexsort((doc_word, doc_word - item_word))
    doc_word, item_word = doc_word[order], item_word[order]
    shift = doc_word - item_word
    starts = np.flatnonzero(np.r_[True, (shift[1:] != shift[:-1]) | (doc_word[1:] != doc_word[:-1] + 1)])
    lengths = np.diff(np.r_[starts, len(shift)]) + min_match - 1
    matches = list(zip((-lengths).tolist(), doc_word[starts].tolist(), item_word[starts].tolist(), strict=True))
    heapq.heapify(matches)
    doc_marks, item_marks, tiles = set(), set(), []
    while matches:
        length, doc, item = heapq.heappop(matches)
        free = [doc + n not in doc_marks and item + n not in item_marks for n in range(-length)]
        if all(free):
            doc_marks.update(range(doc, doc - length))
            item_marks.update(range(item, item - length))
            tiles.append((doc, item, -length))
            continue
        start = 0
        for n, is_free in enumerate([*free, False]):
            if not is_free:
                if n - start >= min_match:
                    heapq.heappush(matches, (start - n, doc + start, item + start))
                start = n + 1
    return sorted(tiles)


def _leaks(batches: Iterator[pa.RecordBatch], table: pa.Table, min_match: int, coverage: float) -> Iterator[pa.RecordBatch]:
    items = _Items(table, min_match)
    tile_type = pa.list_(pa.struct([("doc_word", pa.int32()), ("item_word", pa.int32()), ("words", pa.int32())]))
    for batch in batches:
        rows, found, shares, sizes, all_tiles = [], [], [], [], []
        for part in slices(batch.column(1)):
            words = split_words(part, gaps=PUNCTUATION)
            doc_word, item_word, edges = _seeds(words, items, min_match, coverage)
            first_word = np.searchsorted(words.row, words.row[doc_word], side="left")
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                item = int(items.row[item_word[start]])
                tiles = _tile(doc_word[start:end], item_word[start:end], min_match)
                share = sum(length for _, _, length in tiles) / int(items.words[item])
                if share >= coverage:
                    rows.append(part.first_row + int(words.row[doc_word[start]]))
                    found.append(item)
                    shares.append(share)
                    sizes.append(int(items.words[item]))
                    begin, item_begin = int(first_word[start]), int(items.first[item])
                    all_tiles.append([{"doc_word": d - begin, "item_word": i - item_begin, "words": n} for d, i, n in tiles])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).take(pa.array(rows, pa.int64())),
                items.ids.take(pa.array(found, pa.int64())),
                pa.array(shares, pa.float64()),
                pa.array(sizes, pa.int32()),
                pa.array(all_tiles, tile_type),
            ],
            ["doc_id", "item_id", "coverage", "item_words", "tiles"],
        )
