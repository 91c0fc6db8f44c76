"""Remove boilerplate: lines that stand on many different sites.

A HyperLogLog sketch of the sites of each line merges by aggregation, however common the
line is. Sketches far from the limit decide; lines near it get an exact count of
distinct sites. Lines are compared by a hash of their text without case and outer
white space; empty lines are never boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonefare.session import stored

SKETCH_ERROR = 0.1  # relative standard deviation of a sketch's count
NEAR = 4  # standard deviations around the limit that are counted exactly


def boilerplate_lines(lines: DataFrame, sites: int) -> DataFrame:
    """Hashes of the lines that at least ``sites`` different sites have; ``lines`` has ``line`` and ``site``."""
    spread = stored(
        lines.groupBy("line")
        .agg(F.count("*").alias("copies"), F.approx_count_distinct("site", SKETCH_ERROR).alias("sites"))
        .where(F.col("copies") >= sites),  # fewer copies cannot stand on so many sites
        "line-spread",
    )
    margin = NEAR * SKETCH_ERROR
    near = F.col("sites").between(sites * (1 - margin), sites * (1 + margin))
    exact = (
        lines.join(spread.where(near).select("line"), "line", "left_semi")
        .distinct().groupBy("line").count().where(F.col("count") >= sites).select("line")
    )
    return spread.where(~near & (F.col("sites") > sites)).select("line").union(exact)


def remove_boilerplate(docs: DataFrame, sites: int = 10, site: str = "source") -> DataFrame:
    """Texts without the lines that stand on at least ``sites`` sites.

    ``docs`` needs a unique ``doc_id``, ``text`` and the column named by ``site``; a null site counts as none.
    Returns ``doc_id``, ``text``, ``n_lines`` (before) and ``n_removed``. A null text stays null, with no lines.
    """
    lines = docs.select("doc_id", F.col(f"`{site}`").alias("site"), F.posexplode(F.split("text", "\n")).alias("place", "text"))
    lines = lines.where(F.trim("text") != "").select("doc_id", "site", "place", _line_key(F.col("text")).alias("line"))
    common = stored(boilerplate_lines(lines.select("line", "site"), sites), "boilerplate")
    removed = (
        lines.join(common, "line").groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    )
    parts = F.split("text", "\n")
    kept = F.filter(parts, lambda part, place: ~F.array_contains("places", place))
    return (
        docs.select("doc_id", "text").join(removed, "doc_id", "left")
        .select(
            "doc_id",
            F.when(F.col("places").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
            F.when(F.col("text").isNull(), 0).otherwise(F.size(parts)).alias("n_lines"),
            F.coalesce(F.size("places"), F.lit(0)).alias("n_removed"),
        )
    )


def _line_key(text: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(text)))
