"""Typed views of the feeds that the queries share: distinct records, parsed
integers and parsed pairs.  Each view prunes columns before de-duplication, so
only what a query needs is shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.parsing import pair_key, parse_int, parse_pair_value
from rillet.sources.feeds import read_feed, records


def text_records(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Distinct prose records (default columns ``seq, line``)."""
    return records(read_feed(spark, data_dir, "text_feed"), *(cols or ("seq", "line")))


def parsed_numbers(records_df: DataFrame) -> DataFrame:
    """Integer records that pass the rule, with ``n`` added; others dropped."""
    return records_df.withColumn("n", parse_int(F.col("line"))).where(F.col("n").isNotNull()).drop("line")


def parsed_pairs(records_df: DataFrame) -> DataFrame:
    """Pair records that pass the rule, with ``key`` and ``n`` added; others dropped."""
    return (records_df.withColumn("n", parse_pair_value(F.col("line")))
                      .where(F.col("n").isNotNull())
                      .withColumn("key", pair_key(F.col("line")))
                      .drop("line"))


def numbers(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Valid integer records: ``<cols>, n`` (default ``seq, received_at, n``)."""
    cols = cols or ("seq", "received_at")
    return parsed_numbers(records(read_feed(spark, data_dir, "number_feed"), *cols, "line"))


def pairs(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Valid pair records: ``<cols>, n, key`` (default ``seq, received_at``)."""
    cols = cols or ("seq", "received_at")
    return parsed_pairs(records(read_feed(spark, data_dir, "pair_feed"), *cols, "line"))


def arrival_times(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """The raw ``received_at`` column of a feed: a one-column scan used to cut arrival-time ranges."""
    return read_feed(spark, data_dir, feed).select("received_at")
