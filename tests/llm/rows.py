"""Small made-up texts with the oddities that every corpus operator must stand."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, row string"


def prose(seed: int, words: int) -> str:
    """Invented words in lines; equal seeds give equal texts."""
    rng = random.Random(seed)
    made = ["".join(rng.choices("aeiou rstlnm".replace(" ", ""), k=rng.randint(2, 7))) for _ in range(words)]
    return "".join(word + ("\n" if n % 12 == 11 else " ") for n, word in enumerate(made)).strip()


def odd_texts() -> list[str | None]:
    """Null, empty, blank, one word, not ASCII, equal texts, one very long word and one long text."""
    return [None, "", " \n\t ", "word", "Été à Zürich, ¿qué?", prose(1, 80), prose(1, 80), "x" * 50_000, prose(2, 20_000), "…!? 12"]


def documents(spark: SparkSession, texts: list[str | None], sources: int = 3) -> DataFrame:
    """Rows as in a documents table; extra columns have names that operators use themselves, and every column has nulls."""
    return spark.createDataFrame(
        [
            (n * 3, text, "en" if n % 5 else None, f"s{n % sources}" if n % 7 else None, len(text or "") or None, None, "extra")
            for n, text in enumerate(texts)
        ],
        SCHEMA,
    )
