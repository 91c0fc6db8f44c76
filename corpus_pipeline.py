"""From raw documents to training data: clean, deduplicate, decontaminate, mix and encode.

Each stage takes the session, the documents that the stage before it kept, and the
folder of the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonefare.llm import decontamination, mixing, near_duplicates, toxicity
from zonefare.llm.queries import TOXIC, encode_documents, learn_toxicity, table
from zonefare.session import stored


def without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` but for those whose ``doc_id`` was found, with the same columns in the same order."""
    names = [f"d.`{name.replace('`', '``')}`" for name in docs.columns]
    return docs.alias("d").join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*names)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below the limit."""
    scores = toxicity.score_toxicity(docs, learn_toxicity(docs, table(spark, folder, "labels")))
    return without(docs, scores.where(f"score >= {TOXIC}"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs)
    return without(docs, groups.where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = decontamination.benchmark_leaks(docs, table(spark, folder, "benchmark"))
    return without(docs, leaks)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the sources' target weights ask, dealt to shards and shuffled."""
    return mixing.mix_sources(docs, added=())


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files in the order of the mix; returns each document's place in them."""
    return encode_documents(docs, keep_order=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written before the next one reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
