"""Document fingerprints from the content words that follow common words.

Common words (anchors) are frequent in running text and rare in navigation or
listings. Each anchor in a text, with the next ``CHAIN`` content words after it, is a
signature, and the set of them is the text's fingerprint. Where no anchor is near, as in tables
and lists, every run of words is a signature instead. Two fingerprints are alike
by the Jaccard similarity of their sets. As that cannot exceed the ratio of the
sets' sizes, sets belong to partitions by length, and only sets in the same or in
neighbouring partitions are compared at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Frequent function words of English, German, French and Spanish, for texts without a corpus to count in.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "das der des die ein eine im ist mit und von zu "
    "de du en est et la le les que qui un une "
    "el los para por se una y"
).split()
MOST_ANCHORS = 20  # of each language
CHAIN = 2
REACH = 8  # words after an anchor that may belong to its chain
LEAST = 0.05  # sets that cannot be alike to this degree count as different
_BETWEEN_WORDS = r"[^\p{L}\p{N}]+"


def common_words(docs: DataFrame) -> list[str]:
    """The most frequent words of each language (``lang``) in ``text``; where it is null, of each script."""
    words = docs.select("lang", F.explode(F.split(F.lower(F.col("text").cast("string")), _BETWEEN_WORDS)).alias("word"))
    counts = words.where("word <> ''").groupBy("lang", "word").count()
    script = F.least(F.shiftright(F.ascii("word"), 8), F.lit(0x2E)).cast("string")  # all East Asian ones together
    ranked = Window.partitionBy(F.coalesce("lang", script)).orderBy(F.desc("count"), "word")
    chosen = counts.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= MOST_ANCHORS)
    return sorted(row["word"] for row in chosen.select("word").distinct().collect())  # a few for each language


def spot_signatures(text: Column, anchors: Sequence[str] = ANCHORS) -> Column:
    """The signatures of a text, without repeats; a text without words has the hash of the whole text."""
    words = F.array_remove(F.split(F.lower(text), _BETWEEN_WORDS), "")
    sign = F.bitwise_not(F.lit(0).cast("long"))
    half = lambda word: F.shiftrightunsigned(F.xxhash64(word), 1)
    coded = F.transform(words, lambda word: F.when(word.isin(list(anchors)), half(word).bitwiseXOR(sign)).otherwise(half(word)))

    def far_from_anchors(codes: Column, place: Column) -> Column:
        before = F.slice(codes, F.greatest(place - REACH, F.lit(0)) + 1, F.least(place, F.lit(REACH)))
        return ~F.exists(before, lambda code: code < 0)

    def runs(codes: Column) -> Column:
        return F.array_distinct(F.transform(codes, lambda _, place: F.xxhash64(F.slice(codes, place + 1, CHAIN + 1))))

    def chains(codes: Column) -> Column:
        spots = F.filter(
            F.transform(codes, lambda code, place: F.when(code < 0, F.concat(
                F.array(code),
                F.slice(F.filter(F.slice(codes, place + 2, REACH), lambda other: other >= 0), 1, CHAIN),
            )).when(far_from_anchors(codes, place), F.slice(codes, place + 1, CHAIN + 1))),
            lambda chain: F.size(chain) == CHAIN + 1,
        )
        return F.array_distinct(F.transform(spots, lambda chain: F.xxhash64(chain)))

    # One-element transforms name an intermediate value, so that it is computed once.
    found = F.get(F.transform(F.array(coded), chains), 0)
    others = F.when(text.rlike(r"[\p{L}\p{N}]"), F.get(F.transform(F.array(coded), runs), 0)).otherwise(F.array(F.xxhash64(text)))
    return F.get(F.transform(F.array(found), lambda s: F.when(F.size(s) > 0, s).otherwise(others)), 0)


def fingerprint(signatures: Column) -> Column:
    """A short name of a signature set, equal for equal sets: its size and a digest."""
    digest = F.aggregate(signatures, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))
    return F.concat_ws("-", F.size(signatures), F.lower(F.hex(digest)))


def length_partition(signatures: Column) -> Column:
    """Sets two or more partitions apart are less alike than ``LEAST``."""
    return F.floor(F.log(F.size(signatures).cast("double")) / F.log(F.lit(1 / LEAST)))


def likeness(first: Column, second: Column) -> Column:
    """Jaccard similarity, 0 where the partitions rule out ``LEAST``."""
    both = F.size(F.array_intersect(first, second))
    near = F.abs(length_partition(first) - length_partition(second)) <= 1
    return F.when(near, both / (F.size(first) + F.size(second) - both)).otherwise(F.lit(0.0))


def with_next_text(docs: DataFrame, parts: int) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``, that of the next lower ``doc_id``; the lowest is followed by the highest.

    Rows go to ``parts`` ranges of ``doc_id`` by its quantiles. Inside a range a window finds the next
    text; where a range ends, it is the first one of the next range.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    shares = [n / parts for n in range(1, parts)] or [0.5]
    limits = docs.agg(F.percentile_approx("doc_id", shares, 10 * parts + 1000).alias("limits")).first()["limits"] or []
    bounds = F.array(*map(F.lit, sorted(set(limits)))) if limits else F.array().cast("array<bigint>")
    ranged = docs.withColumn("part", F.size(F.filter(bounds, lambda bound: bound < F.col("doc_id"))))
    tops = ranged.groupBy("part").agg(F.max_by("text", "doc_id").alias("top"))  # a row for each range
    down = Window.orderBy(F.desc("part"))
    everything = down.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tops = tops.select("part", F.coalesce(F.lead("top").over(down), F.first("top").over(everything)).alias("after"))
    inside = Window.partitionBy("part").orderBy(F.desc("doc_id"))
    return (
        ranged.withColumn("follower", F.lead("text").over(inside))
        .join(tops, "part")
        .select("doc_id", "text", F.coalesce("follower", "after").alias("next_text"))
    )
