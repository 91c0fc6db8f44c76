"""Language identification by cross-parsing entropy.

For each language, a suffix automaton holds every substring of a bounded sample
of labelled text. A text is parsed against it into phrases, each the longest
match from where the last one ended. A text in the sample's language needs few,
long phrases; phrases times the log of the sample's length, per symbol,
estimates the cross entropy of text and language. The lowest one wins.

The automaton becomes a table of next states in which a failed match already
leads on to the first state of the next phrase, so many windows of many texts
are parsed together, one table look-up per symbol. Every window of ``WINDOW`` symbols
is parsed on its own; that adds at most one phrase to it, in every language alike.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonefare.llm.words import Slice, slices

WINDOW = 256
PIECE = 50  # characters that the sample takes from one place
_GAP = re.compile(r"[\x00-@\[-`{-\x7f]+")
_NEW_PHRASE = np.int32(1 << 30)


@dataclass(frozen=True)
class LanguageModel:
    """``symbols`` maps bytes to table columns; languages' automata follow each other in ``table``."""

    languages: list[str]
    symbols: np.ndarray
    width: int
    table: np.ndarray  # next state times width, with a flag where a phrase begins
    roots: np.ndarray
    cost: np.ndarray  # bits of a phrase in each language


def fit_languages(labelled: DataFrame, sample_docs: int = 200, sample_bytes: int = 20_000) -> LanguageModel | None:
    """Learn from ``doc_id``, ``text`` and ``lang``; rows where one is null, or text is empty, are left out. None without any.

    The bounded sample: from each language about ``sample_docs`` texts, chosen by a hash
    of the id, and of these together ``sample_bytes`` bytes. They are pieces from random places
    all over the texts, which take turns until the sample is full, however few or short they are.
    """
    rows = labelled.where("lang is not null and doc_id is not null and trim(text) <> ''").select("doc_id", "lang", "text")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("rows"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = (
        rows.join(F.broadcast(sizes), "lang")  # a row for each language
        .where(place * F.col("rows") < sample_docs)
        .select("lang", "text")
    )
    pieces = chosen.mapInArrow(lambda b: _pieces(b, sample_bytes), "lang string, turn int, owner long, piece string").distinct()
    earlier = Window.partitionBy("lang").orderBy("turn", "owner", "piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("before", F.coalesce(F.sum(F.octet_length("piece")).over(earlier), F.lit(0)))  # bounded by the sample
    texts: dict[str, list[str]] = {}
    for lang, _, piece in sorted(map(tuple, pieces.where(F.col("before") < sample_bytes).select("lang", "before", "piece").collect())):
        texts.setdefault(lang, []).append(piece)
    if not texts:
        return None
    symbols = np.zeros(256, dtype=np.uint8)
    symbols[97:123] = symbols[65:91] = np.arange(1, 27)
    high = sorted({byte for group in texts.values() for text in group for byte in text.encode() if byte >= 128})
    symbols[128:] = 27
    symbols[high] = np.arange(28, 28 + len(high))
    width = 29 + len(high)  # the last column is for the end of a window
    tables, roots, cost, at = [], [], [], 0
    for lang in texts:
        sample = _symbols(" ".join(texts[lang]).encode(), symbols)[:sample_bytes]
        table = _parse_table(sample.tolist(), width)
        tables.append(table + np.int32(at * width))
        roots.append(at * width)
        cost.append(np.log2(len(sample) + 1))
        at += len(table)
    return LanguageModel(list(texts), symbols, width, np.concatenate(tables).ravel(), np.array(roots, dtype=np.int32), np.array(cost))


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``lang_pred`` and ``score`` (0 to 1, the share of the best language).

    ``lang_pred`` is ``und``, with score 0, for a text that is null or has no letter, and for all without a model. Equal
    entropies go to the language whose name sorts first.
    """
    if model is None:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the sample
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        lambda batches: _identify(batches, shared.value),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double",
    )


def _pieces(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Pieces of each text in random order, of ``most`` characters together or the whole text; all but letters is one gap."""
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            text = _GAP.sub(" ", text)
            owner = zlib.crc32(text.encode())
            order = np.random.default_rng(owner).permutation(-(-len(text) // PIECE))[: -(-most // PIECE)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(order), pa.string()), pa.array(np.arange(len(order), dtype=np.int32)),
                 pa.array(np.full(len(order), owner, dtype=np.int64)), pa.array([text[n * PIECE : (n + 1) * PIECE] for n in order.tolist()], pa.string())],
                ["lang", "turn", "owner", "piece"],
            )


def _symbols(data: bytes | np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Letters as symbols; all else between letters is one gap."""
    found = symbols[np.frombuffer(data, dtype=np.uint8)]
    return found[np.r_[True, (found[1:] != 0) | (found[:-1] != 0)]] if len(found) else found


def _parse_table(sample: list[int], width: int) -> np.ndarray:
    """The suffix automaton of ``sample`` as a table that goes on with a new phrase where a match ends."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in sample:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        state, last = last, new
        while state >= 0 and symbol not in steps[state]:
            steps[state][symbol] = new
            state = link[state]
        if state < 0:
            continue
        target = steps[state][symbol]
        if length[target] != length[state] + 1:
            copy = len(steps)
            steps.append(dict(steps[target]))
            length.append(length[state] + 1)
            link.append(link[target])
            link[target] = copy
            while state >= 0 and steps[state].get(symbol) == target:
                steps[state][symbol] = copy
                state = link[state]
            target = copy
        link[new] = target
    first = np.full(width, _NEW_PHRASE, dtype=np.int32)
    for symbol, state in steps[0].items():
        first[symbol] += state * width
    table = np.tile(first, (len(steps), 1))
    for state, moves in enumerate(steps):
        table[state, list(moves)] = np.array(list(moves.values()), dtype=np.int32) * width
    table[:, width - 1] = np.arange(len(steps)) * width
    return table


def _phrases(part: Slice, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of each text in each language, and symbols of each text."""
    rows = len(part.offsets) - 1
    found = model.symbols[part.data]
    keep = np.ones(len(found), dtype=bool)
    keep[1:] = (found[1:] != 0) | (found[:-1] != 0)
    before = np.r_[0, np.cumsum(keep)]
    offsets = before[part.offsets]
    found = found[keep]
    size = np.diff(offsets)
    windows = -(-size // WINDOW)
    row = np.repeat(np.arange(rows), windows)
    start = offsets[row] + WINDOW * (np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows))
    length = np.minimum(WINDOW, offsets[row + 1] - start)
    order = np.argsort(-length, kind="stable")
    row, start, length = row[order], start[order], length[order]
    state = np.tile(model.roots[:, None], (1, len(row)))
    new = np.ones(state.shape, dtype=np.int32)
    for step in range(int(length[0]) if len(row) else 0):
        open_windows = int(np.searchsorted(-length, -step, side="left"))
        moved = model.table[state[:, :open_windows] + found[start[:open_windows] + step]]
        new[:, :open_windows] += moved >> 30
        state[:, :open_windows] = moved & (_NEW_PHRASE - 1)
    return np.stack([np.bincount(row, weights=counts, minlength=rows) for counts in new], axis=1), size


def _identify(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    ascii_letter = np.zeros(256, dtype=bool)
    ascii_letter[[*range(65, 91), *range(97, 123)]] = True
    names = np.array([*model.languages, "und"], dtype=object)
    for batch in batches:
        for part in slices(batch.column(1)):
            phrases, size = _phrases(part, model)
            bits = phrases * model.cost / np.maximum(size, 1)[:, None]
            best = bits.argmin(axis=1)
            excess = (bits - bits.min(axis=1, keepdims=True)) * np.minimum(size, 64)[:, None]
            score = 1 / np.exp2(-excess).sum(axis=1)
            letters = np.r_[0, np.cumsum(ascii_letter[part.data])]
            for row in np.flatnonzero(letters[part.offsets[1:]] == letters[part.offsets[:-1]]):
                text = part.data[part.offsets[row] : part.offsets[row + 1]].tobytes().decode()
                if not any(map(str.isalpha, text)):
                    best[row], score[row] = len(model.languages), 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(part.first_row, len(size)), pa.array(names[best], pa.string()), pa.array(score)],
                ["doc_id", "lang_pred", "score"],
            )
