"""Shared steps: reading tables, storing intermediate results, splitting labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.session import scratch_path, ship_package


#: Rows handed to a Python function at once. Texts are long; Spark's default of 10,000 would take hundreds of MB per task.
ROWS_AT_ONCE = "1000"
#: The same limit in bytes, for tables with many very long texts.
BYTES_AT_ONCE = "8m"


def prepare(spark: SparkSession) -> None:
    """Make this package's Python functions usable on the executors, in small batches of rows."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES_AT_ONCE)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table, with the session prepared for this package."""
    prepare(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared checkpoint folder and read back.

    Later steps then start from files that every executor can reach, whatever
    happens to the executors that made them.  They stay on disk until the run's
    folder is cleared, so they are compressed well.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str, *columns: Column | str) -> DataFrame:
    """The chosen columns with a unique ``row_id``, stored so that the numbers stay."""
    return stored(df.select(F.monotonically_increasing_id().alias("row_id"), *columns), name)


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from its id alone; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled(labels: DataFrame, label: str) -> DataFrame:
    """One row ``(doc_id, label)`` per labelled document; the larger of two labels counts."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    return known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
