"""Text quality from a support vector machine over naive Bayes features.

A text is the set of its n-grams: single words and marks, pairs of them, and runs of up
to three word shapes (lower case, capitalised, upper case, ..). A word that stands there again at once counts as
a repeat, whatever it is. Each n-gram present has the value of its class log-count ratio: how much
likelier it is in good texts than in poor ones. A linear model with hinge loss is then fitted
to these values by dual coordinate descent, one labelled text at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonefare.llm.labelled import fit_curve, labelled_texts, sample_labels
from zonefare.llm.words import Slice, mix, random_words, slices, split_words

FEATURES = 1 << 18  # n-grams share this many places, by hash
_SHAPES = 3  # longest run of shapes
_REPEAT, _PAIR, _SHAPE = random_words(41, 3)

_LETTER = np.zeros(256, dtype=bool)  # and digits
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_KINDS = np.zeros((3, 256), dtype=np.int64)  # upper case, lower case, digits
_KINDS[0, 65:91] = _KINDS[1, 97:123] = _KINDS[2, 48:58] = 1


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratio and weight of each place for n-grams, then the intercept and the curve."""

    ratio: np.ndarray
    weight: np.ndarray
    intercept: float
    slope: float
    offset: float


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 4000, penalty: float = 1.0) -> QualityModel | None:
    """Learn from ``text`` of ``docs`` and ``quality`` (1 good, 0 poor) of ``labels``, joined by ``doc_id``.

    The fit uses about ``sample`` texts of each class, chosen by a hash of the id, which bounds what reaches the driver. A
    fifth of them is kept apart to fit the curve. None if a class has no text.
    """
    rows = labelled_texts(docs, sample_labels(labels.where("quality in (0, 1)"), "quality", sample))
    found = rows.select("text", F.col("label").cast("int").alias("label"), "weight", "apart").mapInArrow(
        _indicators, "label int, weight double, apart boolean, places array<int>"
    ).toPandas()  # bounded by the sample and FEATURES
    label, weight, apart = (found[name].to_numpy() for name in ("label", "weight", "apart"))
    places = found["places"].tolist()
    learn = np.flatnonzero(~apart)
    if not len(learn) or label[learn].min() == label[learn].max():
        return None
    counts = [np.bincount(np.concatenate([places[n] for n in learn if label[n] == value]), minlength=FEATURES) + 1.0 for value in (1, 0)]
    ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    values = [_values(ratio, own) for own in places]
    fitted, intercept = hinge_by_dual_descent([places[n] for n in learn], [values[n] for n in learn], 2.0 * label[learn] - 1, FEATURES, penalty)
    held = np.flatnonzero(apart)
    margins = np.array([values[n] @ fitted[places[n]] + intercept for n in held])
    return QualityModel(ratio, fitted, intercept, *fit_curve(margins, label[held].astype(float), weight[held]))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of each row; null and empty texts have no n-grams. Without a model, 0.5."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by FEATURES
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        lambda batches: _score(batches, shared.value), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double"
    )


def hinge_by_dual_descent(
    places: list[np.ndarray], values: list[np.ndarray], sign: np.ndarray, width: int, penalty: float, rounds: int = 30, seed: int = 5
) -> tuple[np.ndarray, float]:
    """Weights and intercept that minimise half their squared norm plus ``penalty`` times the hinge losses.

    Each step solves the dual problem for one row exactly; rows come in a new random order in every round. It ends
    when no row's gradient can still be lowered, or after ``rounds``.
    """
    weights, intercept = np.zeros(width), 0.0
    dual, square = np.zeros(len(sign)), np.array([own @ own + 1 for own in values])
    rng = np.random.default_rng(seed)
    for _ in range(rounds):
        worst = 0.0
        for n in rng.permutation(len(sign)).tolist():
            gradient = sign[n] * (values[n] @ weights[places[n]] + intercept) - 1
            moved = min(max(dual[n] - gradient / square[n], 0.0), penalty) - dual[n]
            if moved:
                dual[n] += moved
                weights[places[n]] += moved * sign[n] * values[n]
                intercept += moved * sign[n]
                worst = max(worst, abs(moved) * square[n])
        if worst < 1e-3:
            break
    return weights, intercept


def _values(ratio: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The ratios of a text's n-grams, at length 1."""
    found = ratio[places]
    return found / (np.sqrt(found @ found) or 1)


def _places(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Row and place of every different n-gram of each text."""
    data, rows = part.data, len(part.offsets) - 1
    cuts = np.zeros(len(data), dtype=bool)
    cuts[1:] = _LETTER[data[1:]] != _LETTER[data[:-1]]
    words = split_words(part, fold_case=False, gaps=_BLANK, cuts=cuts)
    if not len(words.row):
        return words.row, words.row
    key, row = words.key.copy(), words.row
    for back in (1, 2):  # the word before, or the one before a mark
        key[back:][(words.key[back:] == words.key[:-back]) & (row[back:] == row[:-back])] = _REPEAT
    next_to = row[1:] == row[:-1]
    grams, owners = [key, mix(key[:-1] * _PAIR + key[1:])[next_to]], [row, row[1:][next_to]]
    upper, lower, digits = (np.r_[0, np.cumsum(kind[data])][np.stack([words.end, words.start])] for kind in _KINDS)
    shape = 1 + np.minimum(upper[0] - upper[1], 2) + 3 * (lower[0] > lower[1]) + 6 * (digits[0] > digits[1]) + 12 * ~_LETTER[data[words.start]]
    run = np.zeros(len(shape), dtype=np.int64)
    for step in range(_SHAPES):
        run = run[: len(shape) - step] * 32 + shape[step:]
        inside = row[step:] == row[: len(row) - step]
        codes = np.unique(row[step:][inside] << 16 | run[inside])  # few different ones
        grams.append(mix((codes & 0xFFFF).astype(np.uint64) * _SHAPE))
        owners.append(codes >> 16)
    place = (np.concatenate(grams) & np.uint64(FEATURES - 1)).astype(np.int64)
    both = np.unique(np.concatenate(owners) * FEATURES + place)
    return both // FEATURES, both % FEATURES


def _indicators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(0)):
            rows = len(part.offsets) - 1
            row, place = _places(part)
            ends = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
            own = slice(part.first_row, part.first_row + rows)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n)[own] for n in (1, 2, 3)), pa.ListArray.from_arrays(pa.array(ends), pa.array(place.astype(np.int32)))],
                ["label", "weight", "apart", "places"],
            )


def _score(batches: Iterator[pa.RecordBatch], model: QualityModel | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1)):
            rows = len(part.offsets) - 1
            score = np.full(rows, 0.5)
            if model is not None:
                row, place = _places(part)
                ratio = model.ratio[place]
                length = np.sqrt(np.bincount(row, weights=ratio * ratio, minlength=rows))
                margin = np.bincount(row, weights=ratio * model.weight[place], minlength=rows) / np.where(length > 0, length, 1) + model.intercept
                score = 1 / (1 + np.exp(-np.clip(model.slope * margin + model.offset, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column(0)[part.first_row : part.first_row + rows], pa.array(score)], ["doc_id", "score"])
