"""Data-quality reports: redelivered copies, lines that fail to parse, late rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.ordering import BUCKET, range_buckets

#: Record numbers that one task counts, in about 100 bytes each.
ROWS_PER_TASK = 1_000_000


def duplicate_deliveries(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """``feed, seq, copies`` for every ``seq`` stored more than once in a feed.

    Only ``seq`` enters the shuffle.  Nearly every number occurs once, so a task
    has to remember nearly all that it reads: larger feeds are dealt to more
    tasks, not to larger ones.
    """
    def repeated(name: str, feed: DataFrame) -> DataFrame:
        tasks = feed.count() // ROWS_PER_TASK + 1
        counts = feed.select("seq").repartition(tasks, "seq").groupBy("seq").agg(F.count(F.lit(1)).alias("copies"))
        return counts.where(F.col("copies") > 1).select(F.lit(name).alias("feed"), "seq", "copies")

    return reduce(DataFrame.unionByName, [repeated(name, feed) for name, feed in feeds.items()])


def split_by_rule(records: DataFrame, error: Column) -> tuple[DataFrame, DataFrame]:
    """Split records into ``(valid, rejected)`` by an error expression (null = valid).

    ``rejected`` carries a ``reason`` column.  The two sides partition the input.
    """
    tagged = records.withColumn("reason", error)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def late_rows(records: DataFrame, delay_us: int, order=("received_at", "seq"), event_col: str = "sent_at",
              buckets: int | None = None, cut_from: DataFrame | None = None) -> DataFrame:
    """Records whose event time trails the largest event time seen before them.

    For each record (in arrival ``order``) ``m`` is the largest ``event_col`` among
    records strictly before it; it is reported when ``m - event_col > delay_us``.
    The running maximum is computed per quantile range of arrival time in
    parallel, then each range is seeded with the maximum of all earlier ranges
    (a prefix over one row per range).
    Output: ``seq, sent_at, received_at, lateness_us``.
    """
    ev = F.unix_micros(F.col(event_col))
    timed = records.where(F.col(event_col).isNotNull()).withColumn("_ev", ev)
    b = range_buckets(timed, order[0], buckets, cut_from=cut_from)
    per_range = b.groupBy(BUCKET).agg(F.max("_ev").alias("_range_max"))
    seeds = per_range.withColumn(
        "_seed", F.max("_range_max").over(Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)))
    inner = Window.partitionBy(BUCKET).orderBy(*[F.col(c) for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    local = b.withColumn("_local_max", F.max("_ev").over(inner))
    # One row per range: bounded by the bucket count, safe to broadcast.
    joined = local.join(F.broadcast(seeds.select(BUCKET, "_seed")), BUCKET)
    m = F.greatest(F.col("_local_max"), F.col("_seed"))
    return (joined.withColumn("lateness_us", m - F.col("_ev"))
                  .where(F.col("lateness_us") > F.lit(int(delay_us)))
                  .select("seq", F.col(event_col).alias("sent_at"), "received_at", "lateness_us"))


def sender_health(feed: DataFrame, error: Column, cut_from: DataFrame | None = None) -> DataFrame:
    """How each sender of a feed behaves: volume, redelivered copies, invalid lines and longest silence.

    ``error`` is null for a valid line.  Silences are measured per sender within
    ranges of arrival time, then across the ranges, so that a sender with most
    of the rows is spread over many tasks.
    Output: ``sender, records, copies, invalid, longest_silence_us`` (null for a single record).
    """
    lines = feed.select("seq", "sender", "received_at", error.isNotNull().cast("long").alias("_bad"))
    # Copies are equal in every column, so any of them stands for the record.
    distinct = lines.groupBy("seq", "sender", "received_at", "_bad").agg((F.count(F.lit(1)) - 1).alias("_copies"))
    ranged = range_buckets(distinct, "received_at", cut_from=cut_from).withColumn("_at", F.unix_micros("received_at"))
    before = F.lag("_at").over(Window.partitionBy(BUCKET, "sender").orderBy("_at"))
    per_range = (ranged.withColumn("_silence", F.col("_at") - before).groupBy("sender", BUCKET)
                       .agg(F.count(F.lit(1)).alias("_n"), F.sum("_copies").alias("_copies"), F.sum("_bad").alias("_bad"),
                            F.max("_silence").alias("_silence"), F.min("_at").alias("_first"), F.max("_at").alias("_last")))
    last_range = F.lag("_last").over(Window.partitionBy("sender").orderBy(BUCKET))
    return (per_range.withColumn("_between", F.col("_first") - last_range).groupBy("sender")
                     .agg(F.sum("_n").alias("records"), F.sum("_copies").alias("copies"), F.sum("_bad").alias("invalid"),
                          F.greatest(F.max("_silence"), F.max("_between")).alias("longest_silence_us")))
