"""Exact and approximate quantiles, per group or over a whole table.

Exact quantiles interpolate linearly between order statistics: with ``n``
values sorted ascending and indexed from 0, the q-quantile lies at position
``q * (n - 1)`` between the values at the floor and the ceiling of that
position.

One path serves every size. Values fall into narrow buckets whose order is that of
the values, and a partially aggregated count per group and bucket tells which
bucket holds each wanted rank. A bucket of a single value, such as a long run of
ties, gives the answer at once; from the others only the values inside are read
again, counted per distinct value and ranked. A task so holds the different values of
one bucket at most, which lie within 0.1% of each other, and never all values of a group.

For medians beside other statistics of the same groups there is ``grouped_medians``,
which needs a single pass.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

# Buckets per e-fold of magnitude, and a shift that keeps all bucket numbers of
# positive doubles above zero (their logarithms lie within +-746).
_PER_EFOLD = 1024
_SHIFT = 750 * _PER_EFOLD


def _bucket(v: Column) -> Column:
    """A number that never decreases as ``v`` grows; NaN comes last, as in Spark's order."""
    size = F.floor(F.log(F.abs(v)) * _PER_EFOLD) + _SHIFT
    return (
        F.when(F.isnan(v) | (v == float("inf")), F.lit(3 * _SHIFT))
        .when(v == float("-inf"), F.lit(-3 * _SHIFT))
        .when(v == 0, F.lit(0)).when(v > 0, size).otherwise(-size).cast("long")
    )


def _interpolate(lo: Column, hi: Column, pos: Column) -> Column:
    frac = pos - F.floor(pos)
    return F.when(lo == hi, lo).otherwise(lo + (hi - lo) * frac)


def exact_quantiles(
    df: DataFrame,
    value: str | Column,
    probs: Sequence[float],
    names: Sequence[str],
    keys: Sequence[str] = (),
    count_name: str | None = None,
) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``value`` per group of ``keys``.

    Nulls are ignored; groups without values have no row (a global call on an
    empty input returns one row of nulls and a count of 0). ``count_name`` adds the
    number of values. Rows with a null key belong to no group.
    """
    col = F.col(value) if isinstance(value, str) else value
    if not keys:
        return _table_quantiles(df.select(col.cast("double").alias("_v")).where("_v is not null"), probs, names, count_name)
    group = list(keys)
    vals = df.select(*group, col.cast("double").alias("_v")).where("_v is not null")
    vals = vals.withColumn("_b", _bucket(F.col("_v")))

    rising = Window.partitionBy(*group).orderBy("_b")
    counts = vals.groupBy(*group, "_b").agg(F.count("*").alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    counts = counts.withColumn("_before", F.sum("_n").over(rising) - F.col("_n"))
    counts = counts.withColumn("_total", F.sum("_n").over(Window.partitionBy(*group)))
    ranks = []
    for p in probs:
        pos = F.lit(float(p)) * (F.col("_total") - 1)
        ranks += [F.floor(pos).cast("long"), F.ceil(pos).cast("long")]
    targets = F.array(*[F.struct(F.lit(t).alias("_t"), (k - F.col("_before")).alias("_k")) for t, k in enumerate(ranks)])
    inside = F.filter(targets, lambda x: (x["_k"] >= 0) & (x["_k"] < F.col("_n")))
    found = counts.select(*group, "_b", "_total", "_lo", "_hi", F.explode(inside).alias("_x")).select(
        *group, "_b", "_total", "_lo", "_hi", "_x.*"
    )

    single = found.where("_lo = _hi").select(*group, "_total", "_t", F.col("_lo").alias("_value"))
    open_ranks = found.where("_lo < _hi").select(*group, "_b", "_total", "_t", "_k")
    target = [*group, "_total", "_t", "_k"]
    near = vals.join(open_ranks, [*group, "_b"]).groupBy(*target, "_v").count()
    up_to = F.sum("count").over(Window.partitionBy(*target).orderBy("_v"))
    ranked = near.withColumn("_upto", up_to).where("_k < _upto and _k >= _upto - count")
    picked = single.unionByName(ranked.select(*group, "_total", "_t", F.col("_v").alias("_value")))

    at = lambda t: F.max(F.when(F.col("_t") == t, F.col("_value")))
    wide = [F.max("_total").alias("_total"), *[at(t).alias(f"_v{t}") for t in range(len(ranks))]]
    rows = picked.groupBy(*keys).agg(*wide)
    out = [F.col(k) for k in keys]
    for j, (p, name) in enumerate(zip(probs, names)):
        pos = F.lit(float(p)) * (F.col("_total") - 1)
        out.append(_interpolate(F.col(f"_v{2 * j}"), F.col(f"_v{2 * j + 1}"), pos).alias(name))
    if count_name:
        out.append(F.coalesce("_total", F.lit(0)).cast("long").alias(count_name))
    return rows.select(*out)


def _table_quantiles(vals: DataFrame, probs: Sequence[float], names: Sequence[str], count_name: str | None) -> DataFrame:
    """The whole-table case: bucket counts, whose number is bounded, go to the driver, so the second pass filters by literals."""
    counts = vals.groupBy(_bucket(F.col("_v")).alias("_b")).agg(F.count("*").alias("n"), F.min("_v").alias("low"), F.max("_v").alias("high"))
    buckets = sorted(map(tuple, counts.collect()))
    upto = list(accumulate(n for _, n, _, _ in buckets))
    total = upto[-1] if upto else 0
    found: dict[int, float] = {}
    within: dict[int, list[int]] = {}
    for rank in sorted({int(f(p * (total - 1))) for p in probs for f in (math.floor, math.ceil)} if total else ()):
        at = bisect_right(upto, rank)
        _, n, low, high = buckets[at]
        if low == high or math.isnan(high):
            found[rank] = low
        else:
            within.setdefault(at, []).append(rank)
    if within:
        place = F.coalesce(*[F.when(F.col("_v").between(buckets[at][2], buckets[at][3]), at) for at in within]).alias("_at")
        near = vals.select(place, "_v").where("_at is not null").groupBy("_at", "_v").count()
        last = F.sum("count").over(Window.partitionBy("_at").orderBy("_v"))
        wanted = F.array(*[F.struct(F.lit(at).alias("at"), F.lit(rank).alias("rank"), F.lit(rank - upto[at] + buckets[at][1]).alias("k")) for at in within for rank in within[at]])
        ranked = near.withColumn("_last", last).select("*", F.explode(wanted).alias("_w"))
        for row in ranked.where("_w.at = _at and _w.k < _last and _w.k >= _last - count").select("_w.rank", "_v").collect():
            found[row["rank"]] = row["_v"]
    values = []
    for p in probs:
        place = p * (total - 1)
        low, high = (found.get(int(f(place))) if total else None for f in (math.floor, math.ceil))
        values.append(low if low == high else low + (high - low) * (place - math.floor(place)))
    names, kinds = list(names), ["double"] * len(names)
    if count_name:
        names, kinds, values = [*names, count_name], [*kinds, "long"], [*values, total]
    return vals.sparkSession.createDataFrame([tuple(values)], ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds)))


def grouped_medians(df: DataFrame, keys: Sequence[str], value: str, median: str, rows: str, **sums: Column) -> DataFrame:
    """Per group of ``keys``: the exact ``median`` of ``value``, the number of ``rows`` and the given sums, in one pass.

    Rows are first counted and summed per group and value, before and after the shuffle, so a busy group is spread over
    many tasks; what is ordered within a group are its different values. ``value`` must not be null. Each of ``sums`` is
    the sum of an expression over the group's rows.
    """
    counted = df.groupBy(*keys, value).agg(F.count("*").alias(rows), *[F.sum(column).alias(name) for name, column in sums.items()])
    return medians_of_counts(counted, keys, value, median, rows, list(sums))


def medians_of_counts(counted: DataFrame, keys: Sequence[str], value: str, median: str, rows: str, sums: Sequence[str] = ()) -> DataFrame:
    """``grouped_medians`` for values that are counted already, in column ``rows``; a null value counts in the sums alone."""
    group = Window.partitionBy(*keys)
    weight = F.when(F.col(value).isNotNull(), F.col(rows)).otherwise(0)
    ranked = counted.withColumn("_last", F.sum(weight).over(group.orderBy(value))).withColumn("_total", F.sum(weight).over(group))
    # The ranks in the middle, from 1: one for an odd count, two for an even one.
    inside = lambda rank: (rank <= F.col("_last")) & (rank > F.col("_last") - weight)
    middle = [F.max(F.when(inside(rank), F.col(value))) for rank in (F.floor((F.col("_total") + 1) / 2), F.floor(F.col("_total") / 2) + 1)]
    return ranked.groupBy(*keys).agg(
        ((middle[0] + middle[1]) / 2).alias(median), F.sum(rows).alias(rows), *[F.sum(name).alias(name) for name in sums]
    )


def approx_quantiles(
    df: DataFrame,
    value: str | Column,
    probs: Sequence[float],
    names: Sequence[str],
    keys: Sequence[str] = (),
    accuracy: int = 10000,
) -> DataFrame:
    """Quantiles from Spark's mergeable sketch: one partially aggregated pass.

    The result is an input value whose rank is within ``n / accuracy`` of the
    wanted rank.
    """
    col = F.col(value) if isinstance(value, str) else value
    vals = df.select(*keys, col.alias("_v")).where(F.col("_v").isNotNull())
    agg = [F.percentile_approx("_v", list(map(float, probs)), accuracy).alias("_q")]
    grouped = vals.groupBy(*keys).agg(*agg) if keys else vals.agg(*agg)
    return grouped.select(
        *keys, *[F.element_at("_q", i + 1).alias(n) for i, n in enumerate(names)]
    )
