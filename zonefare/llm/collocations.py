"""Phrases whose words belong together, counted from their longest windows only.

Every word opens one window: itself and the words after it in its piece of text, four
at most, padded with nulls. Only these windows are counted. A ``ROLLUP`` over the four
columns then sums their shorter prefixes, so the counts of all words, pairs and triples,
and the number of words of a language, come from the same rows, and no phrase length is
exploded on its own.

Most windows occur once. Passes before therefore mark the words, then the pairs of marked words, the triples of
marked pairs and the fours of marked triples, that occur often enough, each in a bitmap of fixed size. A window is padded from the first word with which it would
hold an unmarked one: a phrase with a rare part is itself rare. Marks of different parts may fall together;
such windows are merely longer than needed, and no count changes. Equal windows are summed before the ``ROLLUP``, which
makes several rows of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonefare.llm.tables import OCCURRENCES, frequency_marks, is_marked, occurrences, stored
from zonefare.llm.words import Slice, Words, ragged, run_keys, slices, split_words

MOST_WORDS = 4
NO_LANGUAGE = "und"
_SLICE = 2 << 20
_COLUMNS = [f"w{n + 1}" for n in range(MOST_WORDS)]

_ENDS = np.zeros(256, dtype=bool)  # characters that end a piece
_ENDS[[*b".,;:!?\n\x0b\x0c\r"]] = True
_GAPS = _ENDS.copy()
_GAPS[[*b" \t"]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, keep_below: int = 80) -> DataFrame:
    """The ``most`` best phrases of 2 to 4 words of each language, among those that occur ``least`` times or more.

    ``docs`` needs ``text`` and ``lang``; a null text is empty, a null language is ``und``. A-Z are lower-cased.
    A phrase scores by how often it occurs (``a``) against its two parts (``l``, ``r``), at the cut
    that speaks most against it: ``2000000 * a / (l + r)``, rounded down. It is left out if a longer phrase that
    contains it has ``keep_below`` percent of its occurrences or more. ``n`` is the number of words of the language.
    Equal scores go by ``a``, then by the phrase's bytes. Tables without words give no rows.
    """
    counts = stored(phrase_counts(docs, least), "phrases")
    phrases = counts.where("size(words) > 1 and a >= 0")
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    known = counts.select("lang", "phrase", "a")
    joined = lambda words: F.array_join(words, " ")
    parts = phrases.select("lang", "phrase", "a", "words", cut).select(
        "lang", "phrase", "a", "k",
        joined(F.slice("words", F.lit(1), F.col("k"))).alias("left"), joined(F.slice("words", F.col("k") + 1, F.size("words"))).alias("right"),
    )
    scored = (
        parts.join(known.toDF("lang", "left", "l"), ["lang", "left"])
        .join(known.toDF("lang", "right", "r"), ["lang", "right"])
        .withColumn("score", F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    inner = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), i -> array_join(slice(words, i, n), ' '))))"
    )
    longer = (
        phrases.where("size(words) > 2")
        .select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    )
    total = counts.where("size(words) = 0").select("lang", F.col("a").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.join(longer, ["lang", "phrase"], "left")
        .where(F.coalesce(100 * F.col("longer") < keep_below * F.col("a"), F.lit(True)))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
        .join(total, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``words``, ``phrase`` and count ``a`` of all phrases with ``least`` occurrences; no words stand for the language's total."""
    known: list[Broadcast] = []
    for _ in range(MOST_WORDS):  # words, pairs, triples, fours
        known.append(docs.sparkSession.sparkContext.broadcast(frequent_runs(docs, least, tuple(known))))  # 16 MB each
    windows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)), F.col("text").cast("string")).mapInArrow(
        lambda batches: _count_windows(batches, [marks.value for marks in known]), ", ".join(f"{name} string" for name in ["lang", *_COLUMNS]) + ", n long"
    )
    windows = windows.groupBy("lang", *_COLUMNS).agg(F.sum("n").alias("n"))
    sums = windows.rollup("lang", *_COLUMNS).agg(F.sum("n").alias("a"), F.grouping_id().alias("summed"))
    # The grouping id has a bit for each column that is summed over, the last column in the lowest bit.
    last = F.element_at(F.array("lang", *_COLUMNS), F.lit(MOST_WORDS + 1) - F.bit_count("summed"))
    whole = sums.where(F.col("summed") < (1 << MOST_WORDS + 1) - 1).where(last.isNotNull())
    words = F.array_compact(F.array(*_COLUMNS))
    return whole.select("lang", words.alias("words"), F.array_join(words, " ").alias("phrase"), "a").where((F.col("a") >= least) | (F.size("words") == 0))


def frequent_runs(docs: DataFrame, least: int, shorter: tuple[Broadcast, ...]) -> np.ndarray:
    """The bitmap, as bytes, that marks runs of words with ``least`` occurrences, one word longer than those in the last of ``shorter``."""
    runs = docs.select(F.col("text").cast("string")).mapInArrow(
        lambda batches: _find_runs(batches, [marks.value for marks in shorter], least), OCCURRENCES
    )
    return frequency_marks(runs, least)


def _words_and_runs(part: Slice, marks: list[np.ndarray]) -> tuple[Words, list[np.ndarray]]:
    """Words of a slice, and for runs of 1, 2, .. words from each place whether they can be frequent; the last length has no marks yet."""
    words = split_words(part, gaps=_GAPS)
    piece = np.cumsum(_ENDS[part.data])[words.start]
    together = (piece[1:] == piece[:-1]) & (words.row[1:] == words.row[:-1])
    runs = [np.ones(len(words.key), dtype=bool)]
    for length, bits in enumerate(marks, 1):
        runs[-1] = runs[-1] & is_marked(bits, run_keys(words.key, length))
        runs.append(runs[-1][:-1] & runs[-1][1:] & together[: max(len(runs[-1]) - 1, 0)])
    return words, runs


def _find_runs(batches: Iterator[pa.RecordBatch], marks: list[np.ndarray], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(0), _SLICE):
            words, runs = _words_and_runs(part, marks)
            yield occurrences(run_keys(words.key, len(marks) + 1)[runs[-1]], least)


def _count_windows(batches: Iterator[pa.RecordBatch], marks: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch.column(0).dictionary_encode()
        language = languages.indices.to_numpy().astype(np.int64)
        for part in slices(batch.column(1), _SLICE):
            words, runs = _words_and_runs(part, marks)
            if not len(words.key):
                continue
            _, sample, word = np.unique(words.key, return_index=True, return_inverse=True)
            columns = []
            for step, inside in enumerate(runs[:MOST_WORDS]):  # 0 is a pad
                column = np.zeros(len(word), dtype=np.int64)
                column[: len(inside)] = np.where(inside, word[step : step + len(inside)] + 1, 0)
                columns.append(column)
            code = language[part.first_row + words.row]
            for column in columns:  # renumbered each time, so the codes stay small
                code = np.unique(code * (len(sample) + 1) + column, return_inverse=True)[1]
            _, first, counts = np.unique(code, return_index=True, return_counts=True)
            texts = _texts(part, words, sample)
            yield pa.RecordBatch.from_arrays(
                [languages.dictionary.take(pa.array(language[part.first_row + words.row[first]])),
                 *(texts.take(pa.array(column[first] - 1, mask=column[first] == 0)) for column in columns),
                 pa.array(counts.astype(np.int64))],
                ["lang", *_COLUMNS, "n"],
            )


def _texts(part: Slice, words: Words, sample: np.ndarray) -> pa.Array:
    """The lower-case words at ``sample``."""
    size = words.end[sample] - words.start[sample]
    data = _LOWER[part.data[ragged(words.start[sample], size)]]
    ends = np.r_[0, np.cumsum(size)].astype(np.int32)
    return pa.StringArray.from_buffers(len(sample), pa.py_buffer(ends), pa.py_buffer(data))
