"""Line feeds: the raw lines a receiver records, read with their declared schema.

A feed row is ``(seq, received_at, sent_at, sender, line)``.  A redelivered line
is an exact copy of its first row (same ``seq``), so a *record* is one distinct
``seq``.  ``records`` removes the copies; every query works on records.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("sender", T.StringType()),
    T.StructField("line", T.StringType()),
])

NEVER_NULL = ("seq", "received_at", "sender", "line")

FEED_DDL = "seq long, received_at timestamp, sent_at timestamp, sender string, line string"

FEEDS = ("text_feed", "number_feed", "pair_feed")


def table_path(data_dir: str, name: str) -> str:
    """Location of one Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a feed in batch with the declared schema.

    Parquet fills a missing column with nulls, so the stored columns are
    compared first: a renamed, missing or differently typed one is an error.
    """
    path = table_path(data_dir, name)
    found = {field.name: field.dataType for field in spark.read.parquet(path).schema}
    wrong = [field.name for field in FEED_SCHEMA if found.get(field.name) != field.dataType]
    if wrong:
        raise ValueError(f"{path} does not hold the feed columns {', '.join(wrong)} in their declared types")
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a feed as a stream with the declared schema.

    ``path`` is a folder that receives Parquet files, or one ``.parquet`` file
    (streamed from its folder, filtered to that file name).  Parquet fills a
    missing column with nulls, so a null in a column that is never null fails
    the stream: the file is not a feed.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet"):
        folder, name = os.path.split(path.rstrip("/"))
        feed = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        feed = reader.parquet(path)
    return feed.withColumns({
        name: F.coalesce(F.col(name), F.raise_error(F.lit(f"a file without feed column {name}")).cast(FEED_SCHEMA[name].dataType))
        for name in NEVER_NULL})


def records(feed: DataFrame, *columns: str) -> DataFrame:
    """Distinct records of a feed: one row per ``seq``.

    ``columns`` prunes the row before the de-duplication shuffle, so long lines
    are only moved when the caller needs them.  Copies are equal in every
    column, so keeping any one of them is exact.  On a stream the seen ``seq``
    values stay in the state store: files of several receivers overlap in time,
    so no age makes a record safe to drop.
    """
    cols = list(columns) if columns else feed.columns
    if "seq" not in cols:
        cols = ["seq"] + cols
    return feed.select(*cols).dropDuplicates(["seq"])
