"""Each corpus operator applied to the tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonefare.llm import (
    collocations, decontamination, language, line_spread, mixing, near_duplicates, passages, quality, secrets, spots, token_alignment, token_files,
    toxicity,
)
from zonefare.session import fresh_run_dir, stored

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
TOXIC = 0.7
GOOD = 0.3
BYTE_LEVEL, SENTENCE_PIECE = "byte_bpe_50k.json", "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """A third of the documents, by a checksum of the id, whose labels no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by form, a digest of those spans, and all spans."""
    found = secrets.find_secrets(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(secrets.spans_text(F.col("base")), 256).alias("base_sha256"),
        secrets.spans_text(F.array_sort(F.concat("base", "random"))).alias("spans"),
    )


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel | None:
    return toxicity.fit_toxicity(docs, labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labels of those not held out."""
    docs = table(spark, folder, "documents")
    scores = toxicity.score_toxicity(docs, learn_toxicity(docs, table(spark, folder, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its text with the second half replaced, and how alike they are."""
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))  # several small ranges even out among tasks
    docs = table(spark, folder, "documents")
    anchors = spots.common_words(docs)
    rows = spots.with_next_text(docs, parts)
    half = F.floor(F.length("text") / 2).cast("int")
    rows = rows.withColumn("edited", F.concat(F.expr("left(text, length(text) - cast(floor(length(text) / 2) as int))"), F.substring("next_text", F.lit(1), half)))
    rows = rows.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        *(spots.spot_signatures(F.col(name), anchors).alias(name) for name in ("text", "edited", "next_text")),
    )
    return rows.select(
        "doc_id", "n_chars", "edited_sha256",
        spots.fingerprint(F.col("text")).alias("fingerprint"), spots.fingerprint(F.col("edited")).alias("edited_fingerprint"),
        spots.likeness(F.col("text"), F.col("edited")).alias("near_edited"), spots.likeness(F.col("text"), F.col("next_text")).alias("near_next"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.taken_words(table(spark, folder, "documents"))


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return line_spread.remove_boilerplate(table(spark, folder, "documents"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with another."""
    return passages.repeated_passages(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from those not held out."""
    docs = table(spark, folder, "documents")
    found = language.identify_languages(docs, language.fit_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, and which."""
    return decontamination.benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def encode_documents(docs: DataFrame, keep_order: bool = False) -> DataFrame:
    """Write ``docs`` as token files below the checkpoint folder and read each document's place and checksum back."""
    spark = docs.sparkSession
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    manifest = token_files.write_token_files(docs, fresh_run_dir(spark, "tokens"), tokenizer, END_OF_DOCUMENT, keep_order)
    return token_files.read_token_files(spark, manifest)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as token ids in binary files, and what the files say of it."""
    return encode_documents(table(spark, folder, "documents"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents and the one of each that stays."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common its links are in all of them."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_LEVEL, SENTENCE_PIECE))
    found = token_alignment.align_tokens(table(spark, folder, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select(
        F.col("doc_id").cast("long").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labels of those not held out (four fifths)."""
    docs, apart = table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = quality.score_quality(docs, quality.fit_quality(docs, table(spark, folder, "labels").where(~apart)))
    return scores.select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
