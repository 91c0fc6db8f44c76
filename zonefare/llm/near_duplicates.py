"""Near-duplicate documents: every pair whose word shingles overlap enough, as groups.

Candidates come from a multi-index join of short signatures. A document's
signature has ``chunks * width`` symbols, each the low ``bits`` bits of one
min-hash, so two symbols agree about as often as the shingle sets overlap. The
signature is cut into chunks; if two signatures differ in at most
``chunks * (errors + 1) - 1`` symbols, then by pigeonhole one chunk differs in at most
``errors`` of them, and leaving out every choice of ``errors`` symbols from each
chunk gives the pair a key in common. Candidates are then confirmed on the
full shingle sets.

Groups of copies may be huge, so pairs are never listed. Texts with equal sets are one
class. Classes that share a key are tied to the key's smallest class, which puts all
possible partners into one neighbourhood. Pages made from one template would all end up in the
same one, though most of each page is its own. So neighbourhoods of many documents are then split by full
sets: put every set in the same order, common shingles last, and two sets that are similar enough
share one of their first shingles. Small ones are quickly compared as they are, and
their texts need not be read for this. Inside a neighbourhood tasks compare full
sets and report only links that join what was not yet joined. Neighbourhoods that
exceed a task are cut into blocks that share some documents; what those do not
connect is compared with every block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonefare.llm.tables import OCCURRENCES, connected_components, frequency_marks, is_marked, occurrences, stored
from zonefare.llm.words import distinct, mix, ragged, random_words, shingles, slices, split_words


@dataclass(frozen=True)
class Matching:
    """Parameters of the join; the defaults miss about two in a million pairs at the limit."""

    words: int = 5
    percent: int = 75  # least size of the intersection, in percent of the union
    chunks: int = 10
    width: int = 4
    errors: int = 1
    bits: int = 16
    block_shingles: int = 2_000_000  # compared in one task
    shared: int = 200  # documents that all blocks of a neighbourhood have
    common: int = 20  # shingles in so many documents come last in the order of a set
    together: int = 100  # documents of a neighbourhood that is not split

    def __post_init__(self) -> None:
        if self.bits * (self.width - self.errors) > 48 or not 0 <= self.errors < self.width:
            raise ValueError("a key holds at most 48 bits of symbols and at least one symbol")

    @property
    def distance(self) -> int:
        """Signatures that differ in so many symbols still share a key."""
        return self.chunks * (self.errors + 1) - 1


def near_duplicate_groups(docs: DataFrame, matching: Matching = Matching()) -> DataFrame:
    """Group documents that reach each other over pairs of similar shingle sets.

    ``docs`` needs ``doc_id`` (unique integer) and ``text``; other columns are ignored.
    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` of its group) and ``kept`` (true for that document). A text
    that is null, empty or white space has no shingles and stands alone; a text of
    fewer words than a shingle has its whole sequence as its only one.
    """
    sketches = stored(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
            lambda batches: _sketch(batches, matching),
            "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>",
        ),
        "sketches",
    )
    same = ["n_shingles", "set_a", "set_b"]
    classes = stored(
        sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("class_id")), "classes"
    )
    links = stored(_confirmed_links(docs, sketches, classes, matching), "similar")
    groups = connected_components(links).toDF("class_id", "group_id")
    member = classes.join(groups, "class_id", "left").select(
        *same, F.coalesce("group_id", "class_id").alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    return sketches.join(member, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def _confirmed_links(docs: DataFrame, sketches: DataFrame, classes: DataFrame, matching: Matching) -> DataFrame:
    """Pairs of classes, enough to connect all that are connected."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    near = neighbourhoods(texts, sketches.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id"), matching)
    near = near.join(sketches.select("doc_id", "n_shingles"), "doc_id")
    areas = near.groupBy("area").agg(
        F.ceil(F.sum("n_shingles") / matching.block_shingles).alias("blocks"), F.count("*").alias("area_docs")
    )
    near = stored(near.join(areas, "area").drop("n_shingles"), "areas")
    block = F.pmod(F.xxhash64("doc_id"), "blocks")
    shared = F.pmod(F.xxhash64("doc_id", F.lit(1)), "area_docs") < matching.shared
    near = near.select(
        "*", block.alias("block"), F.when(shared, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array(block)).alias("seen_in")
    )
    links = (
        texts.join(near, "doc_id")
        .select("area", F.explode("seen_in").alias("block"), "doc_id", "text")
        .groupBy("area", "block")
        .applyInArrow(lambda table: _links_within(table, matching), "doc_id long, other long")
    )
    large = near.where("blocks > 1").select("area", "blocks", "block", "doc_id")
    if large.isEmpty():
        return links
    links = stored(links, "similar")
    return links.union(_links_between_blocks(texts, large, links, matching))


def neighbourhoods(texts: DataFrame, sketches: DataFrame, matching: Matching = Matching()) -> DataFrame:
    """``doc_id`` and ``area`` of all documents that may have a partner; partners are in the same area."""
    near = stored(_tied(sketches.select("doc_id", F.explode("keys").alias("key")), ["key"]), "alike")
    crowded = near.groupBy("area").count().where(F.col("count") > matching.together).select("area")
    large = stored(near.join(crowded, "area", "left_semi"), "crowded")
    if large.isEmpty():
        return near
    inside = stored(texts.join(large, "doc_id").select("area", "doc_id", "text"), "crowded-texts")  # read twice
    counts = inside.select("text").mapInArrow(lambda batches: _find_shingles(batches, matching), OCCURRENCES)
    counts = stored(counts, "shingles")
    marks = texts.sparkSession.sparkContext.broadcast([frequency_marks(counts, least) for least in (2, matching.common)])  # 16 MB each
    first = inside.mapInArrow(
        lambda batches: _first_shingles(batches, *marks.value, matching), "area long, doc_id long, key long"
    )
    return near.join(crowded, "area", "left_anti").select("doc_id", "area").union(_tied(stored(first, "first-shingles"), ["area", "key"]))


def _tied(keyed: DataFrame, key: list[str]) -> DataFrame:
    """Areas of documents that reach each other over equal keys; those without a partner are left out."""
    hubs = keyed.groupBy(*key).agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last"))
    ties = (
        keyed.select("doc_id", *key)
        .join(hubs.where("hub < last").drop("last"), key)
        .where("doc_id > hub")
        .select("doc_id", "hub")
        .distinct()
    )
    near = connected_components(ties)
    return near.union(near.select("component", "component").distinct()).toDF("doc_id", "area")


def _find_shingles(batches: Iterator[pa.RecordBatch], matching: Matching) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(0), 1 << 20):
            yield occurrences(distinct(shingles(split_words(part), matching.words)).key, matching.common)


def _first_shingles(
    batches: Iterator[pa.RecordBatch], repeated: np.ndarray, common: np.ndarray, matching: Matching
) -> Iterator[pa.RecordBatch]:
    """Of each set so many shingles that a similar set, in the same order, has one of them among its own.

    Of those, only what it takes to connect the same documents is handed on: no shingle that a single document has, and
    not all that copies have in common from each of them.
    """
    for batch in batches:
        _, area = np.unique(batch.column(0).to_numpy(), return_inverse=True)
        rows, keys = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)]
        for part in slices(batch.column(2)):
            found = distinct(shingles(split_words(part), matching.words))
            order = np.lexsort((found.key, is_marked(common, found.key), found.row))
            size = np.bincount(found.row, minlength=len(part.offsets) - 1)
            place = np.arange(len(order)) - np.repeat(np.cumsum(size) - size, size)
            wanted = size + 1 - -(-matching.percent * size // 100)
            chosen = order[place < np.repeat(wanted, size)]
            chosen = chosen[is_marked(repeated, found.key[chosen])]
            row, key = part.first_row + found.row[chosen], found.key[chosen]
            enough = connecting(area[row], key, row)
            rows.append(row[enough])
            keys.append(key[enough])
        row, key = np.concatenate(rows), np.concatenate(keys)
        enough = connecting(area[row], key, row)
        row = pa.array(row[enough])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(row), batch.column(1).take(row), pa.array(key[enough].view(np.int64))],
            ["area", "doc_id", "key"],
        )


def connecting(area: np.ndarray, key: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Entries that connect all rows and keys that the whole list connects; every key of an area stays.

    Each key stays with its first row. Another row that has several keys of one first row needs only one of them.
    """
    order = np.lexsort((row, key, area))
    area, key, row = area[order], key[order], row[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (key[1:] != key[:-1]) | (area[1:] != area[:-1])
    first = row[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    more = np.flatnonzero(~new)
    _, one = np.unique(np.stack([row[more], first[more]]), axis=1, return_index=True)
    return order[np.r_[np.flatnonzero(new), more[one]]]


def _links_between_blocks(texts: DataFrame, large: DataFrame, links: DataFrame, matching: Matching) -> DataFrame:
    """Compare what is outside an area's largest group with all documents of the area."""
    groups = connected_components(links).toDF("doc_id", "group_id")
    large = large.join(groups, "doc_id", "left").withColumn("group_id", F.coalesce("group_id", "doc_id"))
    main = (
        large.groupBy("area", "group_id").count()
        .groupBy("area").agg(F.max_by("group_id", F.struct("count", "group_id")).alias("main"))
    )
    large = stored(large.join(main, "area"), "large-areas")
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    outside = large.where("group_id <> main")
    asked = outside.select("area", "doc_id", F.col("block").alias("part"), F.explode(every).alias("block"), F.lit(True).alias("outside"))
    parts = outside.select("area", F.col("block").alias("part")).distinct()
    given = large.select("area", "doc_id", "block").join(parts, "area").select("area", "doc_id", "part", "block", F.lit(False).alias("outside"))
    return (
        texts.join(asked.unionByName(given), "doc_id")
        .groupBy("area", "part", "block")
        .applyInArrow(lambda table: _links_across(table, matching), "doc_id long, other long")
    )


def _sketch(batches: Iterator[pa.RecordBatch], matching: Matching) -> Iterator[pa.RecordBatch]:
    """Size, identity and signature keys of each text's shingle set."""
    symbols = matching.chunks * matching.width
    flips, factors = random_words(21, symbols), random_words(22, symbols)
    mask = np.uint64((1 << matching.bits) - 1)
    kept = list(combinations(range(matching.width), matching.width - matching.errors))
    for batch in batches:
        for part in slices(batch.column(1)):
            rows = len(part.offsets) - 1
            found = distinct(shingles(split_words(part), matching.words))
            size = np.bincount(found.row, minlength=rows)
            has = np.flatnonzero(size)
            first = (np.cumsum(size) - size)[has]
            sets = np.zeros((2, rows), dtype=np.uint64)
            keys = np.zeros((len(has), matching.chunks * len(kept)), dtype=np.uint64)
            if len(has):
                for side in range(2):
                    sets[side, has] = np.add.reduceat(mix(found.key + np.uint64(side + 1)), first)
                signature = np.empty((symbols, len(has)), dtype=np.uint64)
                for symbol in range(symbols):
                    signature[symbol] = np.minimum.reduceat((found.key ^ flips[symbol]) * factors[symbol], first) & mask
                for number in range(keys.shape[1]):
                    chunk, choice = divmod(number, len(kept))
                    key = np.full(len(has), number, dtype=np.uint64)
                    for place in kept[choice]:
                        key = (key << np.uint64(matching.bits)) | signature[chunk * matching.width + place]
                    keys[:, number] = key
            counts = np.where(size > 0, keys.shape[1], 0)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(part.first_row, rows),
                    pa.array(size.astype(np.int64)),
                    pa.array(sets[0].view(np.int64)),
                    pa.array(sets[1].view(np.int64)),
                    pa.ListArray.from_arrays(
                        pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), pa.array(keys.ravel().view(np.int64))
                    ),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "keys"],
            )


class _Sets:
    """Full shingle sets of some documents, searchable by overlap."""

    def __init__(self, table: pa.Table, matching: Matching) -> None:
        self.ids = table.column("doc_id").to_numpy()
        self.percent = matching.percent
        keys, sizes = [], []
        for part in slices(table.column("text")):
            found = distinct(shingles(split_words(part), matching.words))
            keys.append(found.key)
            sizes.append(np.bincount(found.row, minlength=len(part.offsets) - 1))
        self.size = np.concatenate(sizes)
        self.start = np.cumsum(self.size) - self.size
        _, self.term = np.unique(np.concatenate(keys), return_inverse=True)
        self.terms = int(self.term.max()) + 1 if len(self.term) else 0

    def index(self, chosen: np.ndarray) -> None:
        """Search among the ``chosen`` documents from now on."""
        self.chosen = chosen
        term = self.term[ragged(self.start[chosen], self.size[chosen])]
        order = np.argsort(term, kind="stable")
        self.holder = np.repeat(np.arange(len(chosen)), self.size[chosen])[order]
        self.count = np.bincount(term, minlength=self.terms)
        self.first = np.cumsum(self.count) - self.count

    def similar(self, doc: int) -> np.ndarray:
        """The indexed documents similar enough to ``doc``."""
        term = self.term[self.start[doc] : self.start[doc] + self.size[doc]]
        both = np.bincount(self.holder[ragged(self.first[term], self.count[term])], minlength=len(self.chosen))
        union = self.size[doc] + self.size[self.chosen] - both
        return self.chosen[(100 * both >= self.percent * union) & (both > 0)]


def _pairs(ids: np.ndarray, first: list[int], second: list[int]) -> pa.Table:
    return pa.table({
        "doc_id": pa.array(ids[np.array(first, dtype=np.int64)], pa.int64()),
        "other": pa.array(ids[np.array(second, dtype=np.int64)], pa.int64()),
    })


def _links_within(table: pa.Table, matching: Matching) -> pa.Table:
    """Search from document to document; each new one is found once and leaves the index."""
    sets = _Sets(table, matching)
    waiting = np.ones(len(sets.ids), dtype=bool)
    left = len(waiting)
    sets.index(np.arange(left))
    first, second = [], []
    for seed in range(len(waiting)):
        if not waiting[seed]:
            continue
        waiting[seed] = False
        left -= 1
        open_docs = [seed]
        while open_docs and left:
            doc = open_docs.pop()
            found = sets.similar(doc)
            found = found[waiting[found]]
            waiting[found] = False
            left -= len(found)
            first += [doc] * len(found)
            second += found.tolist()
            open_docs += found.tolist()
            if left < len(sets.chosen) // 2:
                sets.index(np.flatnonzero(waiting))
    return _pairs(sets.ids, first, second)


def _links_across(table: pa.Table, matching: Matching) -> pa.Table:
    """Links from the documents of a block to those outside the main group, one per joined pair of groups."""
    sets = _Sets(table, matching)
    outside = table.column("outside").to_numpy()
    sets.index(np.flatnonzero(outside))
    parent = list(range(len(sets.ids)))

    def root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    first, second = [], []
    for doc in np.flatnonzero(~outside).tolist():
        for other in sets.similar(doc).tolist():
            a, b = root(doc), root(other)
            if a != b:
                parent[a] = b
                first.append(doc)
                second.append(other)
    return _pairs(sets.ids, first, second)
