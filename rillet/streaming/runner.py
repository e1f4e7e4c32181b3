"""Running Structured Streaming jobs to completion and keeping their outputs.

Outputs and small job state are written per micro-batch into folders named
``batch_id=<n>``.  A retried batch overwrites its own folder, so a restart from
the checkpoint never adds a row twice, and reading the parent folder gives the
whole output with its ``batch_id``.
"""

from __future__ import annotations

import os
import select
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def batch_folder(base: str, batch_id: int) -> str:
    return f"{base}/batch_id={int(batch_id)}"


def write_batch(df: DataFrame, base: str, batch_id: int, fmt: str = "parquet", **options: str) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    writer = df.write.mode("overwrite").options(**options)
    writer.format(fmt).save(batch_folder(base, batch_id))


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def written_batches(spark: SparkSession, base: str) -> list[int]:
    """Batch ids with a completed folder under ``base`` (any Hadoop file system)."""
    fs, hpath = _fs_and_path(spark, base)
    if not fs.exists(hpath):
        return []
    ids = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            marker = status.getPath().suffix("/_SUCCESS")
            if fs.exists(marker):
                ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def latest_before(spark: SparkSession, base: str, batch_id: int) -> str | None:
    """Folder of the newest completed batch strictly before ``batch_id``, if any."""
    earlier = [b for b in written_batches(spark, base) if b < batch_id]
    return batch_folder(base, earlier[-1]) if earlier else None


def read_batches(spark: SparkSession, base: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """All batch folders under ``base`` with their ``batch_id`` (empty when none)."""
    if not written_batches(spark, base):
        return spark.createDataFrame([], schema + ", batch_id int")
    return spark.read.format(fmt).schema(schema + ", batch_id int").load(base)


def latest_per_key(updates: DataFrame, keys: Iterable[str], value_cols: Iterable[str]) -> DataFrame:
    """Final rows of an update log: for each key, the values of its newest batch."""
    keys, value_cols = list(keys), list(value_cols)
    latest = F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.col("batch_id")).alias("_v")
    return updates.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def print_rows(df: DataFrame) -> None:
    """Print every row, one line each with its columns joined by commas.

    The tasks that hold the rows print them, so on a cluster the lines are in
    the executors' logs and none passes through the driver.
    """
    line = F.concat_ws(",", *[F.col(c).cast("string") for c in df.columns])

    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # One write per line up to the size a pipe takes in one piece, so that tasks do not mix their lines.
            pending = b""
            for text in batch.column(0).to_pylist():
                text = text.encode() + b"\n"
                if pending and len(pending) + len(text) > select.PIPE_BUF:
                    os.write(1, pending)
                    pending = b""
                pending += text
            while pending:
                pending = pending[os.write(1, pending):]
            yield batch.slice(0, 0)

    df.select(line.alias("line")).mapInArrow(show, "line string").write.format("noop").mode("overwrite").save()


def start_stream(df: DataFrame, each: Callable[[DataFrame, int], None], work_dir: str, mode: str = "append",
                 follow: str | None = None) -> StreamingQuery:
    """Start a job that hands each micro-batch to ``each``.

    It ends with the available input, or looks for new files every ``follow``
    (say, ``"10 seconds"``) until it is stopped.
    """
    trigger = {"processingTime": follow} if follow else {"availableNow": True}
    return (df.writeStream.outputMode(mode).foreachBatch(each)
              .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(**trigger).start())


def fail_on_invalid(batch: DataFrame, error_col: str, what: str = "line") -> None:
    """Raise naming the first failing ``seq`` (in arrival order) of a micro-batch, if any."""
    order = [c for c in ("received_at", "seq") if c in batch.columns]
    bad = (batch.where(F.col(error_col).isNotNull())
                .agg(F.min_by(F.struct("seq", error_col), F.struct(*order)).alias("b")).first()["b"])
    if bad is not None:
        raise ValueError(f"invalid {what} at seq {bad['seq']}: {bad[error_col]}")


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait until a query has ended or was stopped, raising its failure if it failed."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming job failed: {err}")
    return query
