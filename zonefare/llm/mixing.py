"""Mix sources to target weights: how often each document is taken, and its place in the output.

Every source's documents fall into permuted blocks. A source's target is met by taking
all blocks as often as the target asks, and a random choice of blocks more often. A tree
then splits these exact block quotas among output shards: at each node the blocks of
one half are drawn from all by a multivariate hypergeometric distribution, so every
shard has the same number of blocks and a fair share of each source, and no block is
drawn twice. Within a shard rows are shuffled. All choices follow from the seed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonefare.session import stored
from zonefare.llm.words import slices, split_words

BLOCKS = 4096  # of each source; the blocks of a small source hold single documents
MOST_COPIES = 3


def target_sizes(sizes: np.ndarray, weights: np.ndarray, most: float = MOST_COPIES) -> np.ndarray:
    """Share the sum of ``sizes`` by weight; what exceeds ``most`` times a source's size goes to the others by weight."""
    targets, open_sources = np.zeros(len(sizes)), np.ones(len(sizes), dtype=bool)
    left = float(sizes.sum())
    while open_sources.any():
        share = np.where(open_sources, left * weights / weights[open_sources].sum(), 0)
        over = open_sources & (share > most * sizes)
        if not over.any():
            return np.where(open_sources, share, targets)
        targets[over] = most * sizes[over]
        left -= targets[over].sum()
        open_sources &= ~over
    return targets


def block_copies(size: np.ndarray, target: float, order: Iterable[int]) -> np.ndarray:
    """How often to take each block, at most ``MOST_COPIES`` times, to come near the target.

    All are taken equally often, then more copies in the given order for as long as some fit. Last,
    one block may go over the target, and repeats of others make room for it, if that ends nearer.
    """
    total = int(size.sum())
    full = int(min(MOST_COPIES, target // total)) if total else 1
    copies, left = np.full(len(size), full), target - full * total
    for _ in range(full, MOST_COPIES):
        for row in order:
            if 0 < size[row] <= left:
                copies[row] += 1
                left -= size[row]
    too_long = np.flatnonzero((size > 0) & (copies < MOST_COPIES))
    if len(too_long):
        last = too_long[size[too_long].argmin()]
        tried, over = copies.copy(), size[last] - left
        tried[last] += 1
        for row in order:
            while row != last and tried[row] > max(full, 1) and size[row] <= over:
                tried[row] -= 1
                over -= size[row]
        if over < left:
            return tried
    return copies


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source in each shard (a row per shard); shards' sums differ by one at most."""
    if shards == 1:
        return quotas[None, :]
    half = shards // 2
    total = int(quotas.sum())
    drawn = rng.multivariate_hypergeometric(quotas, total * half // shards, method="marginals") if total else quotas * 0
    return np.concatenate([split_quotas(drawn, half, rng), split_quotas(quotas - drawn, shards - half, rng)])


def source_targets(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Per source of ``docs`` (``source``, ``size``): its size and target; ``weights`` repeat over sources by code point, null last."""
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size")).toPandas()  # a row for each source
    sizes = sizes.sort_values("source", key=lambda names: names.map(lambda name: (1, "") if name is None else (0, name)))
    given = np.resize(np.array(weights, dtype=float), len(sizes))
    sizes["target"] = target_sizes(sizes["source_size"].to_numpy(), given)
    return docs.sparkSession.createDataFrame(
        list(sizes.itertuples(index=False, name=None)), "source string, source_size long, target double"
    )


def mix_sources(docs: DataFrame, shards: int = 64, seed: int = 7, added: tuple[str, ...] = ("shard", "copy")) -> DataFrame:
    """The mix: rows of ``docs`` as often as they are taken, in the order of shards and in random order within each.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. The shard and the number of the copy are added under the names in
    ``added``, which ``docs`` must not have; with no names, the columns are those of ``docs``.
    """
    taken = set(added) & set(docs.columns)
    if taken:
        raise ValueError(f"columns are in the way of the mix: {sorted(taken)}")
    sized = stored(sized_documents(docs), "sizes")
    rows = docs.select("doc_id", F.col("source").cast("string").alias("source"), F.struct("*").alias("document"))
    places = (
        _with_draws(rows, draw_blocks(sized, source_targets(sized), shards, seed), seed)
        .select("document", "doc_id", F.explode("draws").alias("draw"))
        .select("document", "draw.shard", "draw.copy", F.xxhash64(F.lit(seed), "draw.copy", "doc_id").alias("place"))
    )
    return places.repartitionByRange("shard", "place").sortWithinPartitions("shard", "place").select(
        "document.*", *(F.col(name).alias(alias) for name, alias in zip(("shard", "copy"), added))
    )


def taken_words(docs: DataFrame, shards: int = 64, seed: int = 7) -> DataFrame:
    """What the mix takes of each document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (all in words), and the ``shards`` that its copies go to."""
    sized = stored(sized_documents(docs), "sizes")
    targets = source_targets(sized)
    rows = _with_draws(sized, draw_blocks(sized, targets, shards, seed), seed).alias("d")
    return rows.join(
        F.broadcast(targets.alias("t")), F.col("d.source").eqNullSafe(F.col("t.source"))  # a row for each source
    ).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.coalesce(F.size("draws"), F.lit(0))).alias("taken"),
        F.coalesce(F.col("draws.shard"), F.array().cast("array<int>")).alias("shards"),
    )


def sized_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words of ``text``; null counts 0."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("source").cast("string"), F.col("text").cast("string")).mapInArrow(
        _count_words, f"doc_id {kind}, source string, size long"
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(2)):
            rows = len(part.offsets) - 1
            size = np.bincount(split_words(part).row, minlength=rows)
            place = slice(part.first_row, part.first_row + rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[place], batch.column(1)[place], pa.array(size, pa.int64())], ["doc_id", "source", "size"]
            )


def _block(seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BLOCKS)).cast("int")


def _with_draws(docs: DataFrame, drawn: DataFrame, seed: int) -> DataFrame:
    """``docs`` with the ``draws`` of each row's block; null where the block is not taken."""
    rows = docs.withColumn("mix_block", _block(seed)).alias("d")
    same = (F.col("d.mix_block") == F.col("b.mix_block")) & F.col("d.source").eqNullSafe(F.col("b.source"))
    return rows.join(drawn.alias("b"), same, "left").select(*(f"d.`{name}`" for name in docs.columns), "b.draws")


def draw_blocks(sized: DataFrame, targets: DataFrame, shards: int, seed: int) -> DataFrame:
    """Per taken block (``source``, ``mix_block``) its ``draws``: a shard and a copy number for each time."""
    blocks = sized.groupBy("source", _block(seed).alias("mix_block")).agg(F.sum("size").alias("size"))
    return stored(_dealt(stored(_drawn_blocks(blocks, targets, seed), "copies"), shards, seed), "draws")


def _drawn_blocks(blocks: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """``copies`` of each block that bring a source's words near its target."""

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        size, target = group["size"].to_numpy(), float(group["target"].iloc[0])
        order = np.random.default_rng([seed, len(group)]).permutation(np.argsort(group["mix_block"].to_numpy()))
        return group[["source", "mix_block"]].assign(copies=block_copies(size, target, order.tolist()))

    known = blocks.alias("k").join(
        F.broadcast(targets.alias("t")), F.col("k.source").eqNullSafe(F.col("t.source"))  # a row for each source
    ).select("k.source", "mix_block", "size", "target")
    return known.groupBy("source").applyInPandas(choose, "source string, mix_block int, copies int")


def _dealt(drawn: DataFrame, shards: int, seed: int) -> DataFrame:
    """The shards of each drawn block, from the splitting tree's quotas."""
    drawn = drawn.where("copies > 0")
    quotas = drawn.groupBy("source").agg(F.sum("copies").alias("quota")).orderBy("source").collect()  # a row for each source
    tree = split_quotas(np.array([row["quota"] for row in quotas], dtype=np.int64), shards, np.random.default_rng(seed)) if quotas else np.zeros((shards, 0), dtype=np.int64)
    shares = drawn.sparkSession.createDataFrame(
        [(row["source"], tree[:, n].tolist()) for n, row in enumerate(quotas)], "source string, quotas array<long>"
    )

    def deal(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("mix_block")
        quota = np.asarray(group["quotas"].iloc[0], dtype=np.int64)
        block = np.repeat(group["mix_block"].to_numpy(), group["copies"])
        copy = np.concatenate([np.arange(n) for n in group["copies"]])
        shard = np.random.default_rng([seed, len(block)]).permutation(np.repeat(np.arange(len(quota)), quota))
        draws = [{"shard": s, "copy": c} for s, c in zip(shard.tolist(), copy.tolist(), strict=True)]
        ends = np.cumsum(group["copies"].to_numpy())
        own = [draws[start:end] for start, end in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]
        return pd.DataFrame({"source": group["source"], "mix_block": group["mix_block"], "draws": own})

    joined = drawn.alias("k").join(
        F.broadcast(shares.alias("q")), F.col("k.source").eqNullSafe(F.col("q.source"))
    ).select("k.source", "mix_block", "copies", "quotas")
    return joined.groupBy("source").applyInPandas(deal, "source string, mix_block int, draws array<struct<shard:int,copy:int>>")
