"""Mixing sources to target weights, in whole documents and in parallel.

Each source's documents are put in a random order and walked through, more than
once if the source is to be repeated, until its target number of words is
reached as nearly as whole documents allow.  The walk is cut into blocks.  A splitting tree deals the blocks to
output shards: at each node the blocks of every source are divided between the
two halves by a multivariate hypergeometric draw, so each shard gets a random
composition while all block quotas are met exactly.  Any shard finds its own
part by following one path down the tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.tables import stored

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
BLOCK_WORDS = 32_768
SHARD_BLOCKS = 64


def word_total(text: Column) -> Column:
    """Number of words (runs without ASCII white space) of a text column; 0 for null."""
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([len(t.encode("utf-8", "surrogatepass").split()) if t else 0 for t in texts.to_pylist()], pa.int64())

    return F.arrow_udf(count, "bigint").asNondeterministic()(text)


def target_words(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> list[float]:
    """Words to take from each source, in the order given.

    ``weights`` repeat along the sources and share the sum of all sizes.  A
    target stops at ``most_copies`` times its source's size; what is over goes
    to the other sources by weight, until none is above.
    """
    size = np.array(sizes, float)
    weight = np.resize(np.array(weights, float), len(size))
    target, is_open = np.zeros(len(size)), np.ones(len(size), bool)
    while is_open.any():
        left = size.sum() - target[~is_open].sum()
        target[is_open] = left * weight[is_open] / weight[is_open].sum()
        above = is_open & (target > most_copies * size)
        if not above.any():
            break
        target[above] = most_copies * size[above]
        is_open &= ~above
    return target.tolist()


def shard_blocks(shard: int, shards: int, quotas: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks of each source in one shard."""
    low, high, first, quota = 0, shards, np.zeros(len(quotas), np.int64), quotas
    while high - low > 1:
        middle = (low + high) // 2
        blocks = int(quota.sum()) * (middle - low) // (high - low)
        draw = np.random.default_rng((seed, low, high)).multivariate_hypergeometric(quota, blocks, method="marginals")
        if shard < middle:
            high, quota = middle, draw
        else:
            low, first, quota = middle, first + draw, quota - draw
    return first, quota


@dataclass(frozen=True)
class Mix:
    """``documents``: one row per input row with ``doc, row_id, size, source_size, target``.

    ``places``: one row per use of a document, ``row_id, copy, words, shard,
    place``; ``words`` is the document's size.  Order by ``place`` within a ``shard``.
    """

    documents: DataFrame
    places: DataFrame


def mix_sources(docs: DataFrame, *columns: str, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES,
                block_words: int = BLOCK_WORDS, shard_blocks_each: int = SHARD_BLOCKS, seed: int = 0) -> Mix:
    """Plan a mix of all ``docs``; ``doc`` keeps the chosen ``columns`` (all, if none is named).

    Sources are taken in code-point order, a null source last.  Documents
    without words are never used.  Repeated rows count and are used on their
    own.  Documents stay whole: the last one of a source's walk is taken if that
    ends nearer to the target.  One row per source reaches the driver.
    """
    spark = docs.sparkSession
    chosen = [F.col(f"`{c}`") for c in (columns or docs.columns)]
    documents = stored(docs.select(
        F.monotonically_increasing_id().alias("row_id"), F.struct(*chosen).alias("doc"), "source",
        word_total(F.col("text")).alias("size"), F.xxhash64(F.lit(seed), "doc_id").alias("order")), "mix-documents")
    totals = sorted(documents.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("rows")).collect(),
                    key=lambda r: (r.source is None, r.source or ""))
    targets = target_words([r.words for r in totals], weights, most_copies)
    sources = spark.createDataFrame(
        [(i, r.source, r.words, t, round(t)) for i, (r, t) in enumerate(zip(totals, targets))],
        "number int, source string, source_size bigint, target double, words_due bigint")
    known = documents.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")

    # Each document's start in its source's walk: ranges of the random order are summed first, so no source needs one task.
    ranges = max(1, sum(r.rows for r in totals) // 20_000)
    position = F.least(F.floor((F.col("order") / 2.0 ** 64 + 0.5) * ranges), F.lit(ranges - 1))
    walked = known.select("row_id", "number", "source_size", "words_due", "size", "order", position.alias("range")).where("size > 0")
    earlier = Window.partitionBy("number").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = walked.groupBy("number", "range").agg(F.sum("size").alias("words")).select(
        "number", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("number", "range").orderBy("order", "row_id").rowsBetween(Window.unboundedPreceding, 0)
    started = walked.withColumn("start", F.sum("size").over(within) - F.col("size")).join(offsets, ["number", "range"])

    start = F.col("offset") + F.col("start") + F.col("copy") * F.col("source_size")
    uses = started.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(most_copies - 1)))).select(
        "row_id", "number", "copy", F.col("size").alias("words"), F.floor(start / block_words).alias("block"),
        (F.col("words_due") - start).alias("left")).where("left > 0 and 2 * left >= words").drop("left")

    quotas = np.array([-(-round(t) // block_words) for t in targets], np.int64)
    shards = max(1, -(-int(quotas.sum()) // shard_blocks_each))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"].tolist():
                first, count = shard_blocks(shard, shards, quotas, seed)
                number = np.repeat(np.arange(len(count)), count)
                block = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
                yield pd.DataFrame({"number": number.astype(np.int32), "block": block, "shard": shard})

    dealt = spark.range(shards).mapInPandas(deal, "number int, block bigint, shard bigint")
    # There are more blocks the larger the corpus is, so both sides are shuffled whatever their estimated size.
    places = uses.join(dealt.hint("merge"), ["number", "block"]).select(
        "row_id", "copy", "words", "shard", F.xxhash64(F.lit(seed + 1), "row_id", "copy").alias("place"))
    return Mix(known.select("doc", "row_id", "size", "source_size", "target"), places)


def words_taken(mix: Mix) -> DataFrame:
    """``mix.documents`` with ``taken``, the words that the mix takes from each document, repeats counted."""
    taken = mix.places.groupBy("row_id").agg(F.sum("words").alias("taken"))
    return mix.documents.join(taken, "row_id", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix with their own columns, each shard together and shuffled.

    A document that is taken twice comes twice.
    """
    mix = mix_sources(docs, **options)
    used = mix.documents.select("row_id", "doc").join(mix.places, "row_id")
    return used.select("shard", "place", "doc").repartition("shard").sortWithinPartitions("shard", "place").select("doc.*")
