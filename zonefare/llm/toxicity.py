"""Toxicity scores from two Kneser-Ney language models, one per class.

Each model gives the probability of a word in the texts of its class. Counts are discounted, and what
the discount frees goes to backoff counts that both classes share: in how many texts of the whole
corpus a word occurs. A rare expression that one class happens to have is so judged much as in the other.

A text is toxic because of some expressions, not of the ordinary ones around them, whose many small
differences would drown them. The log-likelihoods are therefore compared word by word, and only words that
the toxic model finds likelier by a clear margin count. Their sum is divided by the length of
the text, so a text that is repeated keeps its score. A logistic curve fitted on labelled texts that the models have not
seen turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonefare.llm.labelled import fit_curve, labelled_texts, sample_labels
from zonefare.session import stored
from zonefare.llm.words import PUNCTUATION, slices, split_words

DISCOUNT = 3.0  # texts
MARGIN = 1.5  # log-likelihood ratio from which a word counts
ENDING = 25  # ordinary words added to each text, so that one word does not decide on a text of few


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted keys of the words that speak for toxicity, by how much beyond the margin, and the curve."""

    words: np.ndarray
    evidence: np.ndarray
    slope: float
    offset: float


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> ToxicityModel | None:
    """Learn from ``text`` of ``docs`` and ``toxic`` (1 or 0) of ``labels``, joined by ``doc_id``.

    Class counts come from about ``sample`` texts of each class, chosen by a hash of the id; a fifth of them is
    kept apart for the curve. The shared counts come from all texts of ``docs``. None if a class has no text.
    """
    chosen = labelled_texts(docs, sample_labels(labels.where("toxic in (0, 1)"), "toxic", sample))
    learn = chosen.where("not apart").select("text", F.col("label").cast("int").alias("label"))
    counts = learn.mapInArrow(_count_texts, "word long, toxic long, ordinary long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")
    )
    counts = stored(counts, "class-counts")
    corpus = docs.select(F.col("text").cast("string"), F.lit(0)).mapInArrow(_count_texts, "word long, toxic long, ordinary long")
    corpus = stored(corpus.groupBy("word").agg(F.sum("ordinary").alias("texts")), "corpus-counts")
    of = lambda name: (F.sum(name), F.sum(F.least(F.col(name), F.lit(DISCOUNT))))
    toxic, toxic_freed, ordinary, ordinary_freed = counts.agg(*of("toxic"), *of("ordinary")).first()
    if not toxic or not ordinary:
        return None
    shared = F.col("texts") / (corpus.agg(F.sum("texts")).first()[0] or 1)
    likelihood = lambda name, total, freed: (F.greatest(F.col(name) - DISCOUNT, F.lit(0.0)) + freed * shared) / total
    ratio = F.log(likelihood("toxic", toxic, toxic_freed) / likelihood("ordinary", ordinary, ordinary_freed))
    known = counts.join(corpus, "word").select("word", (ratio - MARGIN).alias("evidence")).where("evidence > 0").orderBy("word")
    known = known.toPandas()  # at most the words of the sample
    model = ToxicityModel(known["word"].to_numpy(), known["evidence"].to_numpy(), 1.0, 0.0)
    held = chosen.where("apart").select(F.struct("label", "weight").alias("doc_id"), "text")
    held = score_toxicity(held, model, raw=True).select("doc_id.*", "score").toPandas()  # bounded by the sample
    slope, offset = fit_curve(*(held[name].to_numpy(dtype=float) for name in ("score", "label", "weight")))
    return ToxicityModel(model.words, model.evidence, max(slope, 0.0), offset)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, raw: bool = False) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of each row; a null text or one without words is like one of ordinary words.

    With ``raw``, the score is the evidence for each word of the text. Without a model it is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most the words of the sample
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        lambda batches: _score(batches, shared.value, raw),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double",
    )


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts labelled 1 and 0 each word occurs."""
    for batch in batches:
        label = batch.column(1).to_numpy()
        for part in slices(batch.column(0)):
            words = split_words(part, gaps=PUNCTUATION)
            keys, which = np.unique(words.key, return_inverse=True)
            once = np.unique(words.row * np.int64(len(keys) + 1) + which)
            row, word = np.divmod(once, len(keys) + 1)
            toxic = label[part.first_row + row] == 1
            counts = (np.bincount(word[own], minlength=len(keys)) for own in (toxic, ~toxic))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *(pa.array(count.astype(np.int64)) for count in counts)], ["word", "toxic", "ordinary"])


def _score(batches: Iterator[pa.RecordBatch], model: ToxicityModel | None, raw: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1)):
            rows = len(part.offsets) - 1
            score = np.full(rows, 0.5)
            if model is not None:
                words = split_words(part, gaps=PUNCTUATION)
                evidence = np.zeros(len(words.key))
                if len(model.words):
                    key = words.key.view(np.int64)
                    at = np.minimum(np.searchsorted(model.words, key), len(model.words) - 1)
                    evidence = np.where(model.words[at] == key, model.evidence[at], 0)
                score = np.bincount(words.row, weights=evidence, minlength=rows) / (np.bincount(words.row, minlength=rows) + ENDING)
                if not raw:
                    score = 1 / (1 + np.exp(-np.clip(model.slope * score + model.offset, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column(0)[part.first_row : part.first_row + rows], pa.array(score)], ["doc_id", "score"])
