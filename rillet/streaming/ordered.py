"""Streaming jobs whose result depends on arrival order, exact across micro-batches.

Files of several receivers overlap in time, so a micro-batch may hold records
that belong before those of an earlier one.  These jobs therefore first keep
what they receive and work on a record only once its place is settled:

* a job that ends with its input settles everything at the end;
* a job that keeps running settles, after each micro-batch, all records that are
  at least ``delay_us`` older than the newest one.

A record that arrives after a later one was settled fails the job, naming its
``seq``; none is dropped.  Each step writes its results and what the next step
needs into folders of its own, then a marker row.  Only marked steps count, so a
restart repeats an unfinished step and never adds a row twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.streaming.runner import (batch_folder, fail_on_invalid, print_rows, run_available, start_stream,
                                     write_batch, written_batches)

LIVE_DELAY_US = 60_000_000
MARK = "last_us long, last_seq long, records long, batch long"


@dataclass(frozen=True)
class Mark:
    """How far a job has come: the last settled record, the number of settled records, the last batch looked at."""
    last_us: int | None = None
    last_seq: int | None = None
    records: int = 0
    batch: int = -1


@dataclass(frozen=True)
class OrderedWork:
    """What an ordered job does with newly settled records.

    ``emit(records, kept, before, now)`` gives a step's results, and
    ``keep(records, kept, before, now, emitted)`` what the next step needs;
    ``kept`` is null in the first step.  Neither may rely on the size of a step.
    """
    emitted_schema: str
    kept_schema: str
    emit: Callable[[DataFrame, DataFrame | None, Mark, Mark], DataFrame]
    keep: Callable[[DataFrame, DataFrame | None, Mark, Mark, DataFrame], DataFrame]


def _steps(spark: SparkSession, work_dir: str, part: str) -> list[int]:
    """Finished steps that have a folder of this part."""
    marked = set(written_batches(spark, f"{work_dir}/marks"))
    return [step for step in written_batches(spark, f"{work_dir}/{part}") if step in marked]


def _read(spark: SparkSession, work_dir: str, part: str, schema, steps: list[int]) -> DataFrame:
    if not steps:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[batch_folder(f"{work_dir}/{part}", step) for step in steps])


def emitted_rows(spark: SparkSession, work_dir: str, work: OrderedWork) -> DataFrame:
    """The results of all finished steps."""
    return _read(spark, work_dir, "out", work.emitted_schema, _steps(spark, work_dir, "out"))


def kept_rows(spark: SparkSession, work_dir: str, work: OrderedWork) -> DataFrame:
    """What the newest finished step keeps for the next one."""
    return _read(spark, work_dir, "kept", work.kept_schema, _steps(spark, work_dir, "kept")[-1:])


def settle(spark: SparkSession, work_dir: str, work: OrderedWork, schema, delay_us: int | None) -> int | None:
    """Run one step over the records whose order is settled; returns its number, or null if nothing is new."""
    marks = written_batches(spark, f"{work_dir}/marks")
    done = marks[-1] if marks else -1
    before = Mark(*_read(spark, work_dir, "marks", MARK, [done]).first()) if marks else Mark()
    new = [batch for batch in written_batches(spark, f"{work_dir}/received") if batch > before.batch]
    held = [done] if done in _steps(spark, work_dir, "held") else []
    if not new and (delay_us is not None or not held):
        return None
    step = done + 1
    place = F.struct(F.unix_micros("received_at").alias("us"), F.col("seq"))
    fresh = _read(spark, work_dir, "received", schema, new)
    if before.last_us is not None:
        settled = F.struct(F.lit(before.last_us).cast("long").alias("us"), F.lit(before.last_seq).cast("long").alias("seq"))
        late = fresh.where(place < settled).agg(F.min("seq")).first()[0]
        if late is not None:
            raise ValueError(f"record at seq {late} arrived after later records were settled")
    ready = fresh.unionByName(_read(spark, work_dir, "held", schema, held))
    if delay_us is not None:
        newest = ready.agg(F.max(F.unix_micros("received_at"))).first()[0]
        settled_by = F.unix_micros("received_at") <= F.lit(max(newest or 0, before.last_us or 0) - int(delay_us))
        write_batch(ready.where(~settled_by), f"{work_dir}/held", step)
        ready = ready.where(settled_by)
    found = ready.agg(F.count(F.lit(1)).alias("n"), F.max(place).alias("last")).first()
    now = replace(before, batch=new[-1] if new else before.batch)
    if found["n"]:
        now = Mark(found["last"]["us"], found["last"]["seq"], before.records + found["n"], now.batch)
        kept = kept_rows(spark, work_dir, work) if _steps(spark, work_dir, "kept") else None
        write_batch(work.emit(ready, kept, before, now), f"{work_dir}/out", step)
        emitted = _read(spark, work_dir, "out", work.emitted_schema, [step])
        write_batch(work.keep(ready, kept, before, now, emitted), f"{work_dir}/kept", step)
    write_batch(spark.createDataFrame([astuple(now)], MARK), f"{work_dir}/marks", step)
    return step if found["n"] else None


def run_in_order(spark: SparkSession, received: DataFrame, work_dir: str, work: OrderedWork,
                 show: Callable[[DataFrame], DataFrame] | None = None, follow: str | None = None,
                 delay_us: int | None = None) -> None:
    """Run an ordered job over a stream of distinct records with ``seq`` and ``received_at``.

    A ``problem`` column, where there is one, must be null: the first record
    with a problem fails the job.  ``show`` turns a step's results into the
    printed lines; without it nothing is printed.
    """
    if follow and delay_us is None:
        delay_us = LIVE_DELAY_US

    def step() -> None:
        number = settle(spark, work_dir, work, received.schema, delay_us)
        if number is not None and show:
            print_rows(show(_read(spark, work_dir, "out", work.emitted_schema, [number])))

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{work_dir}/received", batch_id)
        if "problem" in batch.columns:
            fail_on_invalid(_read(spark, work_dir, "received", received.schema, [batch_id]), "problem")
        if delay_us is not None:
            step()

    run_available(start_stream(received, each, work_dir, follow=follow))
    if delay_us is None:
        step()
