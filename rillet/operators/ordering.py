"""Positions and running totals in arrival order, without a single hot task.

``row_number() OVER (ORDER BY ...)`` with no partition, or ``PARTITION BY key``
with one dominant key, sends everything (or the hot key) through one task.
Here the order column is first cut into ranges at its approximate quantiles.
Rows are numbered inside each ``(range, key)`` group in parallel; a small table
of per-group counts and sums, one row per group, gives each group its offset
by a prefix sum.  The result equals the plain numbering exactly, whatever the
skew, because the ranges are contiguous in the order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_range_bucket"


def _default_buckets(df: DataFrame) -> int:
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(8, 4 * parts)


def range_buckets(df: DataFrame, time_col: str, buckets: int | None = None,
                  relative_error: float | None = None, cut_from: DataFrame | None = None) -> DataFrame:
    """Add ``_range_bucket``: the index of the quantile range ``time_col`` falls in.

    The split points come from ``approxQuantile`` (one pass, bounded output of
    ``buckets - 1`` values); ``Bucketizer`` assigns ranges by binary search on
    the executors.  Ties on one instant stay in one range.  ``cut_from`` may
    supply a cheaper DataFrame with a similar distribution of ``time_col``
    (say, the raw column before parsing and de-duplication); split points only
    balance the work, so any choice gives the same final result.
    """
    buckets = buckets or _default_buckets(df)
    relative_error = relative_error or 1.0 / (8 * buckets)
    micros = df.withColumn("_order_us", F.unix_micros(F.col(time_col)).cast("double"))
    source = micros if cut_from is None else cut_from.select(
        F.unix_micros(F.col(time_col)).cast("double").alias("_order_us"))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = source.approxQuantile("_order_us", probs, relative_error) if probs else []
    if not cuts:  # no row has a time
        return df.withColumn(BUCKET, F.lit(0))
    splits = [float("-inf")] + sorted(set(c for c in cuts if c is not None)) + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_order_us", outputCol=BUCKET,
                          handleInvalid="keep").transform(micros)
    return bucketed.withColumn(BUCKET, F.col(BUCKET).cast("int")).drop("_order_us")


def ordered_prefix(df: DataFrame, order: Sequence[str], by: Sequence[str] = (),
                   pos_col: str = "pos", sum_col: str | None = None,
                   running_col: str = "running_total", buckets: int | None = None,
                   cut_from: DataFrame | None = None) -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order`` within each ``by`` group.

    With ``sum_col``, also add the running 64-bit sum of that column up to and
    including each row.  ``order`` must be unique within a group and its first
    column must be a timestamp (it drives the range cut).

    ``cut_from`` is passed to ``range_buckets``.  Each row also carries ``_group_rows``, the size of its ``by`` group, so
    callers can drop short tails without another pass.
    """
    by = list(by)
    order_cols = [F.col(c) for c in order]
    b = range_buckets(df, order[0], buckets, cut_from=cut_from)

    aggs = [F.count(F.lit(1)).alias("_n")]
    if sum_col:
        aggs.append(F.sum(F.col(sum_col).cast("long")).alias("_s"))
    per_range = b.groupBy(*by, BUCKET).agg(*aggs)
    before = Window.partitionBy(*by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (per_range
               .withColumn("_off_n", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .withColumn("_group_rows", F.sum("_n").over(Window.partitionBy(*by))))
    if sum_col:
        offsets = offsets.withColumn("_off_s", F.coalesce(F.sum("_s").over(before), F.lit(0)))
    offsets = offsets.drop("_n", "_s")

    inner = Window.partitionBy(BUCKET, *by).orderBy(*order_cols)
    local = b.withColumn("_local", F.row_number().over(inner) - 1)
    if sum_col:
        local = local.withColumn(
            "_local_s", F.sum(F.col(sum_col).cast("long")).over(inner.rowsBetween(Window.unboundedPreceding, 0)))
    if not by:
        # One row per range: bounded by the bucket count, safe to broadcast.
        offsets = F.broadcast(offsets)
    rows = local.join(offsets, on=[*by, BUCKET], how="inner")
    rows = rows.withColumn(pos_col, (F.col("_off_n") + F.col("_local")).cast("long"))
    if sum_col:
        rows = rows.withColumn(running_col, (F.col("_off_s") + F.col("_local_s")).cast("long"))
    return rows.drop(BUCKET, "_local", "_local_s", "_off_n", "_off_s")
