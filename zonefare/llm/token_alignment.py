"""Align the tokens that two tokenizers make of the same texts.

The ends of the tokens, counted in bytes, are kept in a dictionary from end to token number, one for
each tokenizer. (It is a table with a place for each byte, so many texts are handled at once.) Ends that
both have, in order, cut the text into groups: the smallest runs of tokens that cover the same bytes on
both sides. Within a group every pair of overlapping tokens is a link.

Neither tokenizer has a token that goes on over a space after a visible ASCII character. Texts are
cut there, and each different piece is encoded and aligned once in a while, not at every occurrence.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from zonefare.session import stored
from zonefare.llm.words import Slice, ragged, slices, split_words

PAIRS_AT_ONCE = 4_000_000  # pairs of ids whose counts a worker holds; more are looked up in several passes
KNOWN_PIECES = 1_000_000  # of a worker; more are aligned again, with the same result
_JOINED = 64  # pieces that are encoded as one text
_BLANK = "▁"  # stands for a space in the second tokenizer's pieces
_COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
_NO_GAPS = np.zeros(256, dtype=bool)
_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[33:127] = True


def align_tokens(docs: DataFrame, byte_level_file: str, sentence_piece_file: str, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Groups and links between the tokens of a byte-level BPE (A) and a SentencePiece BPE (B) for each row of ``docs``.

    Both encode a space and ``text``, without special tokens. Returns ``doc_id``, ``groups`` (ids of A, a bar, ids of
    B; groups are separated by semicolons), ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best``
    (links whose pair of ids is linked in as many texts as any other pair with that id of A) and ``count_sum`` (over the links,
    the number of texts in which their pair is linked). Texts that are null, empty, or that a tokenizer does not
    give back unchanged have no tokens: their counts are 0 and ``groups`` is empty. Equal rows count each time.
    """
    files = (byte_level_file, sentence_piece_file)
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    pairs = stored(pair_counts(rows, *files), "pairs")
    passes = max(1, -(-pairs.count() // pairs_at_once))
    rows = rows.withColumn("n_best", F.lit(0).cast("long")).withColumn("count_sum", F.lit(0).cast("long"))
    for turn in range(passes):
        some = pairs.where(F.pmod(F.xxhash64("a"), F.lit(passes)) == turn).orderBy("pair").toPandas()  # about pairs_at_once rows
        shared = docs.sparkSession.sparkContext.broadcast(tuple(some[name].to_numpy() for name in ("pair", "texts", "best")))
        if turn < passes - 1:
            rows = stored(rows.mapInArrow(
                lambda batches, shared=shared: _look_up(batches, files, shared.value, False), f"doc_id {kind}, text string, n_best long, count_sum long"
            ), "links")
    return rows.mapInArrow(
        lambda batches: _look_up(batches, files, shared.value, True), f"doc_id {kind}, groups string, " + ", ".join(f"{name} long" for name in _COUNTS)
    )


def pair_counts(docs: DataFrame, byte_level_file: str, sentence_piece_file: str) -> DataFrame:
    """Per linked pair of ids: ``pair`` (a key), ``a``, ``texts`` in which it is linked, and whether no pair of ``a`` has more (``best``)."""
    found = docs.select(F.col("text").cast("string")).mapInArrow(
        lambda batches: _count_pairs(batches, (byte_level_file, sentence_piece_file)), "pair long, a int, texts long"
    )
    pairs = stored(found.groupBy("pair", "a").agg(F.sum("texts").alias("texts")), "pair-counts")
    return pairs.join(pairs.groupBy("a").agg(F.max("texts").alias("most")), "a").select(
        "pair", "a", "texts", (F.col("texts") == F.col("most")).alias("best")
    )


class Alignment(NamedTuple):
    """Group of each token of A and of B, and the token numbers of each link, in the order of the text."""

    group_a: np.ndarray
    group_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def align(sizes_a: np.ndarray, sizes_b: np.ndarray) -> Alignment:
    """Align two token sequences that cover the same bytes, given the bytes of each token."""
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    at_a, at_b = np.zeros((2, int(ends_a[-1]) + 1 if len(ends_a) else 1), dtype=np.int32)  # end -> token number, from 1
    at_a[ends_a], at_b[ends_b] = np.arange(1, len(ends_a) + 1), np.arange(1, len(ends_b) + 1)
    common = np.flatnonzero((at_a > 0) & (at_b > 0))
    either = np.flatnonzero((at_a > 0) | (at_b > 0))  # between two of these lie one token of each side: a link
    return Alignment(
        np.searchsorted(common, ends_a), np.searchsorted(common, ends_b), np.searchsorted(ends_a, either), np.searchsorted(ends_b, either)
    )


class Growing:
    """An array that is added to at its end. Its room doubles when it runs out, so what it holds is seldom copied."""

    def __init__(self, dtype: type, *first: int) -> None:
        self.room, self.size = np.array(first, dtype=dtype), len(first)

    def add(self, values: np.ndarray) -> None:
        size = self.size + len(values)
        if size > len(self.room):
            room = np.empty(max(size, 2 * len(self.room)), dtype=self.room.dtype)
            room[: self.size] = self.values
            self.room = room
        self.room[self.size : size] = values
        self.size = size

    @property
    def values(self) -> np.ndarray:
        return self.room[: self.size]


class PieceAligner:
    """Aligns each different piece of text once, and keeps results in flat arrays by the number of the piece."""

    def __init__(self, byte_level_file: str, sentence_piece_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        self.a, self.b = Tokenizer.from_file(byte_level_file), SentencePieceProcessor(model_file=sentence_piece_file)
        self.a.encode_special_tokens = True
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that byte-level tokens show as themselves
        shown = {chr(byte): byte for byte in visible}
        shown |= {chr(256 + n): byte for n, byte in enumerate(sorted(set(range(256)) - set(visible)))}
        self.bytes_a = [bytes(shown[x] for x in self.a.id_to_token(n)) if all(x in shown for x in self.a.id_to_token(n)) else b"" for n in range(self.a.get_vocab_size())]
        pieces = map(self.b.id_to_piece, range(self.b.vocab_size()))
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(n) else piece.replace(_BLANK, " ").encode() for n, piece in enumerate(pieces)
        ]
        self.size_a, self.size_b = (np.array(list(map(len, names))) for names in (self.bytes_a, self.bytes_b))
        self.data_a, self.data_b = (np.frombuffer(b"".join(names), dtype=np.uint8) for names in (self.bytes_a, self.bytes_b))
        self.width = len(self.bytes_b)
        self.names = pa.array([f"{n}{mark}" for n in range(max(len(self.bytes_a), self.width)) for mark in ",|;"], pa.large_string())
        self._forget()

    def _forget(self) -> None:
        self.keys, self.number = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self._groups, self._group_ends = Growing(np.uint8), Growing(np.int64, 0)
        self._counts = [Growing(np.int64) for _ in range(4)]
        self._links, self._link_ends = Growing(np.int64), Growing(np.int64, 0)

    @property
    def groups(self) -> pa.Array:
        return pa.LargeStringArray.from_buffers(len(self.keys), pa.py_buffer(self._group_ends.values), pa.py_buffer(self._groups.values))

    @property
    def counts(self) -> list[np.ndarray]:
        """Tokens of A and of B, groups, links. Without tokens: not given back unchanged."""
        return [own.values for own in self._counts]

    @property
    def links(self) -> np.ndarray:
        return self._links.values

    @property
    def first_link(self) -> np.ndarray:
        return self._link_ends.values

    def pieces(self, part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row and number of every piece of the slice, and the rows that have tokens."""
        rows, size = len(part.offsets) - 1, np.diff(part.offsets)
        data = np.full(len(part.data) + rows, 32, dtype=np.uint8)  # a space stands before each text
        offsets = part.offsets + np.arange(rows + 1)
        data[ragged(offsets[:-1] + 1, size)] = part.data
        cuts = np.zeros(len(data), dtype=bool)
        cuts[1:] = (data[1:] == 32) & _VISIBLE[data[:-1]]
        cuts[offsets[1:] - 1] = False  # a space that ends a text stays with the word before it
        found = split_words(Slice(part.first_row, data, offsets), fold_case=False, gaps=_NO_GAPS, cuts=cuts)
        keys, sample, which = np.unique(found.key, return_index=True, return_inverse=True)
        if len(self.keys) > KNOWN_PIECES:
            self._forget()
        place = np.searchsorted(self.keys, keys)
        known = place < len(self.keys)
        known[known] = self.keys[place[known]] == keys[known]
        number = np.zeros(len(keys), dtype=np.int64)
        number[known] = self.number[place[known]]
        new = np.flatnonzero(~known)
        if len(new):
            number[new] = self._learn(data, found.start[sample[new]], found.end[sample[new]])
            self.keys, self.number = np.insert(self.keys, place[new], keys[new]), np.insert(self.number, place[new], number[new])
        number = number[which]
        broken = np.bincount(found.row, weights=self.counts[0][number] == 0, minlength=rows)
        return found.row, number, (broken == 0) & (size > 0)

    def _learn(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Align new pieces, given where each begins and ends in ``data``; returns their numbers."""
        closed, pieces = _VISIBLE[data[end - 1]], len(start)
        order = np.argsort(~closed, kind="stable")
        size = (end - start)[order]
        (a, count_a), (b, count_b) = self._encode(data[ragged(start[order], size)], np.cumsum(size), int(closed.sum()))
        found = align(self.size_a[a], self.size_b[b])
        piece_a = np.repeat(np.arange(pieces), count_a)
        groups = np.bincount(piece_a[np.flatnonzero(np.diff(found.group_a, append=-1))], minlength=pieces)
        links = np.bincount(piece_a[found.link_a], minlength=pieces)
        written = self._written(a, b, found)
        ends = np.frombuffer(written.buffers()[1], dtype=np.int64)[np.cumsum(count_a + count_b)]
        number = np.empty(pieces, dtype=np.int64)
        number[order] = len(self.keys) + np.arange(pieces)
        self._group_ends.add(self._groups.size + ends)
        self._groups.add(np.frombuffer(written.buffers()[2] or b"", dtype=np.uint8)[: ends[-1]])
        for own, values in zip(self._counts, (count_a, count_b, groups, links), strict=True):
            own.add(values)
        self._link_ends.add(self._links.size + np.cumsum(links))
        self._links.add(a[found.link_a] * self.width + b[found.link_b])
        return number

    def _encode(self, whole: np.ndarray, ends: np.ndarray, closed: int) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Ids of A and of B for all pieces, and how many each piece has; those not given back unchanged have none.

        ``whole`` holds the pieces one after another, ``ends`` says where each ends. The first ``closed`` of them
        end in a visible character. They are encoded many at a time, as one text.
        """
        last = np.r_[np.arange(_JOINED, closed, _JOINED), np.arange(max(closed, 1), len(ends) + 1)] - 1
        ids = self._ids(_cut(whole, ends[last]))
        flat = [np.fromiter(chain.from_iterable(own), dtype=np.int64) for own in ids]
        sizes = [size[own] for size, own in zip((self.size_a, self.size_b), flat, strict=True)]
        starts = [(np.cumsum(size) - size)[own] for size, own in zip((self.size_a, self.size_b), flat, strict=True)]
        if all(np.array_equal(data[ragged(*own)], whole) for data, *own in zip((self.data_a, self.data_b), starts, sizes, strict=True)):
            tokens = [np.searchsorted(np.cumsum(size), ends, side="right") for size in sizes]
            return tuple((own, np.diff(count, prepend=0)) for own, count in zip(flat, tokens, strict=True))
        pieces = _cut(whole, ends)
        ids_a, ids_b = self._ids(pieces)
        for n, piece in enumerate(pieces):
            if any(b"".join(map(names.__getitem__, own[n])) != piece for names, own in ((self.bytes_a, ids_a), (self.bytes_b, ids_b))):
                ids_a[n], ids_b[n] = [], []
        return tuple(
            (np.fromiter(chain.from_iterable(own), dtype=np.int64), np.fromiter(map(len, own), dtype=np.int64, count=len(own))) for own in (ids_a, ids_b)
        )

    def _ids(self, texts: list[bytes]) -> tuple[list[list[int]], list[list[int]]]:
        decoded = [text.decode() for text in texts]
        found = self.a.encode_batch_fast(decoded, add_special_tokens=False)
        return [own.ids for own in found], self.b.encode([text[1:] for text in decoded], num_threads=1)  # B adds the first space itself

    def _written(self, a: np.ndarray, b: np.ndarray, found: Alignment) -> pa.Array:
        """All ids as text with the mark that follows each: group by group, those of A before those of B."""
        groups = int(found.group_a[-1]) + 1 if len(a) else 0
        of_a, of_b = np.bincount(found.group_a, minlength=groups), np.bincount(found.group_b, minlength=groups)
        ids = np.zeros(len(a) + len(b), dtype=np.int64)
        ids[np.arange(len(a)) + (np.cumsum(of_b) - of_b)[found.group_a]] = 3 * a + np.diff(found.group_a, append=-1).astype(bool)
        ids[np.arange(len(b)) + np.cumsum(of_a)[found.group_b]] = 3 * b + 2 * np.diff(found.group_b, append=-1).astype(bool)
        return self.names.take(pa.array(ids))


@lru_cache(maxsize=1)
def _aligner(byte_level_file: str, sentence_piece_file: str) -> PieceAligner:
    return PieceAligner(byte_level_file, sentence_piece_file)


def _count_pairs(batches: Iterator[pa.RecordBatch], files: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    aligner = _aligner(*files)
    for batch in batches:
        for part in slices(batch.column(0)):
            row, number, whole = aligner.pieces(part)
            own = _distinct((row * (len(aligner.keys) + 1) + number)[whole[row]])  # a piece counts once for each text
            row, number = np.divmod(own, len(aligner.keys) + 1)
            count = aligner.counts[3][number]
            pair = aligner.links[ragged(aligner.first_link[number], count)]
            names, pair = np.unique(pair, return_inverse=True)
            once = _distinct(np.repeat(row, count) * (len(names) + 1) + pair)
            texts = np.bincount(once % (len(names) + 1), minlength=len(names))
            yield pa.RecordBatch.from_arrays(
                [pa.array(names), pa.array((names // aligner.width).astype(np.int32)), pa.array(texts.astype(np.int64))], ["pair", "a", "texts"]
            )


def _look_up(
    batches: Iterator[pa.RecordBatch], files: tuple[str, str], known: tuple[np.ndarray, np.ndarray, np.ndarray], last: bool
) -> Iterator[pa.RecordBatch]:
    """Add what ``known`` pairs give to ``n_best`` and ``count_sum``; the ``last`` pass returns the groups in place of the texts."""
    aligner = _aligner(*files)
    pairs, texts, best = known
    for batch in batches:
        for part in slices(batch.column("text")):
            rows = len(part.offsets) - 1
            place = slice(part.first_row, part.first_row + rows)
            row, number, whole = aligner.pieces(part)
            used, which = np.unique(number, return_inverse=True)
            count = aligner.counts[3][used]
            pair, owner = aligner.links[ragged(aligner.first_link[used], count)], np.repeat(np.arange(len(used)), count)
            at = np.minimum(np.searchsorted(pairs, pair), max(len(pairs) - 1, 0))
            hit = pairs[at] == pair if len(pairs) else np.zeros(len(pair), dtype=bool)
            sums = []
            for name, values in (("n_best", best), ("count_sum", texts)):
                own = np.zeros(len(used), dtype=np.int64)
                np.add.at(own, owner[hit], values[at[hit]].astype(np.int64))
                sums.append(_by_row(own[which], row, rows) * whole + batch.column(name)[place].to_numpy())
            if not last:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[place], batch.column("text")[place], *map(pa.array, sums)], ["doc_id", "text", "n_best", "count_sum"]
                )
                continue
            kept = whole[row]
            groups = aligner.groups.take(pa.array(number[kept]))
            ends = np.frombuffer(groups.buffers()[1], dtype=np.int64)[groups.offset : groups.offset + len(groups) + 1] if len(groups) else np.zeros(1, dtype=np.int64)
            offsets = ends[np.r_[0, np.cumsum(np.bincount(row[kept], minlength=rows))]]
            joined = pa.LargeStringArray.from_buffers(rows, pa.py_buffer(offsets), groups.buffers()[2] if len(groups) else pa.py_buffer(b""))
            counts = [_by_row(values[number], row, rows) * whole for values in aligner.counts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[place], pc.ascii_rtrim(joined, characters=";").cast(pa.string()), *map(pa.array, counts + sums)],
                ["doc_id", "groups", *_COUNTS],
            )


def _cut(data: np.ndarray, ends: np.ndarray) -> list[bytes]:
    text, ends = data.tobytes(), ends.tolist()
    return [text[start:end] for start, end in zip([0, *ends[:-1]], ends, strict=True)]


def _distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order; sorting whole numbers is faster than the hash table of ``np.unique``."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _by_row(values: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Sums of whole numbers by row; rows are in ascending order."""
    total = np.r_[0, np.cumsum(values)]
    return np.diff(total[np.searchsorted(row, np.arange(rows + 1))])
