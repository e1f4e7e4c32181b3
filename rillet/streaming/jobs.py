"""Streaming jobs: read a feed as a stream, process it, print and keep results.

Every job reads its source once with the declared schema, removes redelivered
copies by the record numbers kept in the state store, and ends in
``foreachBatch``: results are written per batch (idempotent on retry), then
printed by the tasks that hold them.  By default a job processes what is there
and stops; with ``follow`` it keeps looking for new files until it is stopped.

Jobs that need state across batches keep it where it scales best:

* tumbling and sliding sums: Spark's windowed aggregation in update mode, so the
  newest row per window is the final value;
* count windows, sessions and running totals depend on arrival order and go
  through ``streaming.ordered``, which keeps the unfinished window, the open
  sessions or the totals between its steps.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.parsing import (int_error, pair_error, pair_key, parse_int, parse_pair_value,
                                      render_pair, upper_line, words)
from rillet.operators import count_windows as cw
from rillet.operators.custom import flat_map_column, flat_map_python
from rillet.operators.ordering import ordered_prefix
from rillet.operators.session_changes import CHANGES_DDL, change_rows, change_sessions
from rillet.operators.setting_windows import PARTS_DDL, Combine, advance_windows, window_rows
from rillet.operators.text import rising_words, split_words
from rillet.operators.time_windows import merge_sessions, micros, session_rows, slot_summaries
from rillet.sources.feeds import FEED_DDL, FEED_SCHEMA, read_feed_stream, records
from rillet.sources.text_files import LINES_DDL, read_text_folder_stream
from rillet.streaming.ordered import OrderedWork, emitted_rows, kept_rows, run_in_order
from rillet.streaming.runner import (batch_folder, fail_on_invalid, latest_before, latest_per_key, print_rows,
                                     read_batches, run_available, start_stream, write_batch, written_batches)


def _records(spark: SparkSession, source: str, *cols: str, max_files: int | None) -> DataFrame:
    return records(read_feed_stream(spark, source, max_files), *cols)


def _echo(spark: SparkSession, base: str, batch_id: int, schema: str, render, console: bool) -> None:
    if console:
        rows = spark.read.schema(schema).parquet(batch_folder(base, batch_id))
        print_rows(render(rows) if render else rows)


# ---------------------------------------------------------------- stateless relays

def upper_case_job(spark: SparkSession, source: str, work_dir: str, console: bool = True,
                   max_files: int | None = None, follow: str | None = None) -> DataFrame:
    """Upper-case every received line and print it.  Result: ``seq, line``."""
    recs = _records(spark, source, "seq", "received_at", "line", max_files=max_files)
    out = recs.select("seq", upper_line(F.col("line")).alias("line"))
    schema = "seq long, line string"

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{work_dir}/out", batch_id)
        _echo(spark, f"{work_dir}/out", batch_id, schema, lambda d: d.select("line"), console)

    run_available(start_stream(out, each, work_dir, follow=follow))
    return read_batches(spark, f"{work_dir}/out", schema).drop("batch_id")


def checked_echo_job(spark: SparkSession, source: str, work_dir: str, console: bool = True,
                     max_files: int | None = None, follow: str | None = None) -> DataFrame:
    """Echo integer lines while checking each parses; any bad line fails the job.

    The parsed values are not used, yet every line is checked before its batch
    is written.  Result: ``seq, line``.
    """
    recs = _records(spark, source, "seq", "received_at", "line", max_files=max_files)
    schema = "seq long, line string"

    def each(batch: DataFrame, batch_id: int) -> None:
        fail_on_invalid(batch.withColumn("_err", int_error(F.col("line"))), "_err", "integer line")
        write_batch(batch.select("seq", "line"), f"{work_dir}/out", batch_id)
        _echo(spark, f"{work_dir}/out", batch_id, schema, lambda d: d.select("line"), console)

    run_available(start_stream(recs, each, work_dir, follow=follow))
    return read_batches(spark, f"{work_dir}/out", schema).drop("batch_id")


def text_file_sink(spark: SparkSession, source: str, out_dir: str, work_dir: str,
                   max_files: int | None = None, follow: str | None = None) -> DataFrame:
    """Write every received line to text files under ``out_dir`` (one folder per batch).

    Lines are written byte for byte and separated by line feeds only; the
    folder is read back the same way.  Result: ``line``.
    """
    recs = _records(spark, source, "seq", "received_at", "line", max_files=max_files)

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("line"), out_dir, batch_id, fmt="text", lineSep="\n")

    run_available(start_stream(recs, each, work_dir, follow=follow))
    return read_text_lines(spark, out_dir)


def ingest_job(spark: SparkSession, source: str, work_dir: str, max_files: int | None = None,
               follow: str | None = None) -> DataFrame:
    """Write the distinct records of a feed as a clean table under ``work_dir/table``; returns the table."""
    recs = _records(spark, source, *FEED_SCHEMA.fieldNames(), max_files=max_files)
    run_available(start_stream(recs, lambda batch, batch_id: write_batch(batch, f"{work_dir}/table", batch_id), work_dir,
                               follow=follow))
    return read_batches(spark, f"{work_dir}/table", FEED_DDL).drop("batch_id")


def text_folder_job(spark: SparkSession, source: str, work_dir: str, console: bool = True, max_files: int | None = None,
                    follow: str | None = None) -> DataFrame:
    """Read a growing folder of plain text files into a table of lines under ``work_dir/out`` and print them.

    Result: ``file, byte_offset, line`` (see ``sources.text_files``).
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{work_dir}/out", batch_id)
        _echo(spark, f"{work_dir}/out", batch_id, LINES_DDL, lambda d: d.select("line"), console)

    run_available(start_stream(read_text_folder_stream(spark, source, max_files), each, work_dir, follow=follow))
    return read_batches(spark, f"{work_dir}/out", LINES_DDL).drop("batch_id")


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of a text folder, split at line feeds only (carriage returns kept)."""
    if not written_batches(spark, folder):
        return spark.createDataFrame([], "line string")
    return spark.read.option("lineSep", "\n").text(folder).select(F.col("value").alias("line"))


def _messages(batch: DataFrame, topic: str) -> DataFrame:
    return batch.select("seq", F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                        F.encode(F.col("line"), "UTF-8").alias("value"))


def publish(messages: DataFrame, brokers: str | None, topic: str, options: dict | None = None) -> None:
    """Publish ``key, value`` rows to a Kafka topic; a failed write raises."""
    if not brokers:
        return
    (messages.select("key", "value").write.format("kafka")
             .option("kafka.bootstrap.servers", brokers).option("topic", topic)
             .options(**{f"kafka.{k}": v for k, v in (options or {}).items()}).save())


MESSAGE_SCHEMA = "seq long, topic string, key binary, value binary"


def kafka_relay_job(spark: SparkSession, source: str, work_dir: str, topic: str,
                    brokers: str | None = None, console: bool = True,
                    max_files: int | None = None, follow: str | None = None) -> DataFrame:
    """Relay every line unchanged to one topic and to the console, reading the source once.

    Messages have no key and the line's UTF-8 bytes as value.  Each batch's
    messages are also kept under ``work_dir/published`` (replaced on retry),
    which is the returned record of what was sent: ``seq, topic, key, value``.
    Without ``brokers`` nothing leaves the job but that record.
    """
    recs = _records(spark, source, "seq", "received_at", "line", max_files=max_files)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            msgs = _messages(batch, topic)
            publish(msgs, brokers, topic)
            write_batch(msgs, f"{work_dir}/published", batch_id)
            if console:
                print_rows(batch.select("line"))
        finally:
            batch.unpersist()

    run_available(start_stream(recs, each, work_dir, follow=follow))
    return read_batches(spark, f"{work_dir}/published", MESSAGE_SCHEMA).drop("batch_id")


def fan_out_delivery(spark: SparkSession, source: str, targets: DataFrame, work_dir: str,
                     path_root: str | None = None, console: bool = True, connect: bool = True,
                     max_files: int | None = None, follow: str | None = None) -> DataFrame:
    """Deliver every line to every enabled target, reading the source once per batch.

    ``targets`` is the small settings table (``target_id, kind, topic, brokers,
    path, enabled, options``).  Console targets print, ``kafka`` targets publish,
    ``text`` targets write one folder per batch (``path_root`` relocates their
    paths).  With ``connect=False`` topics are not contacted (dry run).  What
    each target received is kept per batch and returned: ``target_id, seq, line``.
    """
    enabled = [r.asDict() for r in targets.where(F.col("enabled")).orderBy("target_id").collect()]
    recs = _records(spark, source, "seq", "received_at", "line", max_files=max_files)

    def target_path(t: dict) -> str:
        path = t["path"] or f"target-{t['target_id']}"
        return f"{path_root.rstrip('/')}/{path.lstrip('/')}" if path_root else path

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("seq", "line").persist()
        try:
            for t in enabled:
                if t["kind"] == "console":
                    if console:
                        print_rows(batch.select("line"))
                elif t["kind"] == "kafka":
                    opts = dict(kv.split("=", 1) for kv in (t["options"] or "").split(";") if "=" in kv)
                    if connect:
                        publish(_messages(batch, t["topic"]), t["brokers"], t["topic"], opts)
                elif t["kind"] == "text":
                    write_batch(batch.select("line"), target_path(t), batch_id, fmt="text", lineSep="\n")
                else:
                    raise ValueError(f"unknown target kind {t['kind']!r}")
                write_batch(batch.select(F.lit(int(t["target_id"])).cast("long").alias("target_id"), "seq", "line"),
                            f"{work_dir}/delivered/target_id={int(t['target_id'])}", batch_id)
        finally:
            batch.unpersist()

    run_available(start_stream(recs, each, work_dir, follow=follow))
    parts = [read_batches(spark, f"{work_dir}/delivered/target_id={int(t['target_id'])}",
                          "target_id long, seq long, line string").drop("batch_id") for t in enabled]
    result = parts[0] if parts else spark.createDataFrame([], "target_id long, seq long, line string")
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# ---------------------------------------------------------------- word counts

def _merged_totals(known: DataFrame | None, fresh: DataFrame, key: str) -> DataFrame:
    """Earlier totals per key with those of new records added."""
    return (fresh if known is None else known.unionByName(fresh)).groupBy(key).agg(F.sum("total").alias("total"))


def _with_earlier(rows: DataFrame, known: DataFrame | None, key: str, running: str) -> DataFrame:
    """Running values that continue from the earlier totals."""
    if known is None:
        return rows
    earlier = known.select(key, F.col("total").alias("_earlier"))
    return (rows.join(earlier, key, "left")
                .withColumn(running, F.col(running) + F.coalesce("_earlier", F.lit(0))).drop("_earlier"))


def word_count_job(spark: SparkSession, source: str, work_dir: str, console: bool = True,
                   max_files: int | None = None, follow: str | None = None, delay_us: int | None = None) -> DataFrame:
    """Each word's running count after every occurrence, printed as ``(word,count)``.

    Occurrences count in arrival order ``(received_at, seq, pos)``, whatever
    files and micro-batches they come in (see ``streaming.ordered``).  Between
    steps only the total of each word is kept.  Result: ``seq, pos, word, count``.
    """
    recs = _records(spark, source, "seq", "received_at", "line", max_files=max_files)

    def emit(lines, known, before, now):
        occurrences = split_words(lines, keep=("seq", "received_at"))
        numbered = ordered_prefix(occurrences, order=("received_at", "seq", "pos"), by=["word"], pos_col="_k",
                                  cut_from=lines)
        counted = numbered.withColumn("count", F.col("_k") + 1)
        return _with_earlier(counted, known, "word", "count").select("seq", "pos", "word", "count")

    def keep(lines, known, before, now, emitted):
        return _merged_totals(known, emitted.groupBy("word").agg(F.count(F.lit(1)).alias("total")), "word")

    work = OrderedWork("seq long, pos int, word string, count long", "word string, total long", emit, keep)
    run_in_order(spark, recs, work_dir, work, _shown(console, "word", "count"), follow, delay_us)
    return emitted_rows(spark, work_dir, work)


def _shown(console: bool, *pair: str) -> Callable[[DataFrame], DataFrame] | None:
    """How an ordered job prints its results: as a pair of columns, or all columns."""
    if not console:
        return None
    return lambda rows: rows.select(render_pair(*[F.col(c) for c in pair])) if pair else rows


def word_count_update_stream(spark: SparkSession, source: str, work_dir: str, console: bool = True,
                             max_files: int | None = None, follow: str | None = None) -> DataFrame:
    """Per micro-batch, the new totals of the words that batch changed (update mode).

    Result: ``batch_id, word, count``; the newest row of each word is its total.
    """
    recs = _records(spark, source, "seq", "received_at", "line", max_files=max_files)
    totals = recs.select(F.explode(words(F.col("line"))).alias("word")).groupBy("word").count()
    schema = "word string, count long"

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{work_dir}/out", batch_id)
        _echo(spark, f"{work_dir}/out", batch_id, schema,
              lambda d: d.select(render_pair(F.col("word"), F.col("count"))), console)

    run_available(start_stream(totals, each, work_dir, mode="update", follow=follow))
    return read_batches(spark, f"{work_dir}/out", schema).select("batch_id", "word", "count")


def word_totals_merge(spark: SparkSession, source: str, table_dir: str, work_dir: str,
                      max_files: int | None = None, follow: str | None = None) -> DataFrame:
    """Keep a persistent ``word, count`` table up to date, merging each batch into it.

    Each batch adds its word counts to the previous version of the table and
    writes the next version (copy-on-write merge keyed by batch id): a retried
    batch rebuilds the same version, and a restart continues from the last one.
    Result: the newest version of the table.
    """
    recs = _records(spark, source, "seq", "received_at", "line", max_files=max_files)

    def each(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select(F.explode(words(F.col("line"))).alias("word")).groupBy("word").agg(
            F.count(F.lit(1)).alias("_add"))
        prev_path = latest_before(spark, table_dir, batch_id)
        if prev_path is None:
            merged = fresh.withColumnRenamed("_add", "count")
        else:
            prev = spark.read.parquet(prev_path)
            merged = (prev.join(fresh, "word", "full_outer")
                          .select("word", (F.coalesce("count", F.lit(0)) + F.coalesce("_add", F.lit(0)))
                                  .cast("long").alias("count")))
        write_batch(merged, table_dir, batch_id)

    run_available(start_stream(recs, each, work_dir, follow=follow))
    return current_word_totals(spark, table_dir)


def current_word_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest version of a merged word-total table."""
    versions = written_batches(spark, table_dir)
    if not versions:
        return spark.createDataFrame([], "word string, count long")
    return spark.read.parquet(f"{table_dir}/batch_id={versions[-1]}").select("word", "count")


def trending_words_job(spark: SparkSession, source: str, work_dir: str, length_us: int = 600_000_000, k: int = 20,
                       console: bool = True, max_files: int | None = None, follow: str | None = None) -> DataFrame:
    """The ``k`` words of each window whose use rose most against the window before.

    Spark keeps the counts per window and word; each micro-batch writes the new
    counts of those it changed and prints the lists of the windows they touch.
    Result: ``window_start, rank, word, count, previous``.
    """
    recs = _records(spark, source, "seq", "received_at", "line", max_files=max_files)
    counts = (recs.select("received_at", F.explode(words(F.col("line"))).alias("word"))
                  .groupBy(F.window("received_at", micros(length_us)).alias("_w"), "word").agg(F.count(F.lit(1)).alias("count"))
                  .select(F.col("_w.start").alias("window_start"), "word", "count"))
    schema = "window_start timestamp, word string, count long"

    def latest(since=None) -> DataFrame:
        updates = read_batches(spark, f"{work_dir}/out", schema)
        if since is not None:
            updates = updates.where(F.col("window_start") >= F.lit(since) - F.expr(f"interval {micros(length_us)}"))
        return latest_per_key(updates, ["window_start", "word"], ["count"])

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{work_dir}/out", batch_id)
        if not console:
            return
        first = spark.read.schema(schema).parquet(batch_folder(f"{work_dir}/out", batch_id)).agg(F.min("window_start")).first()[0]
        if first is not None:
            print_rows(rising_words(latest(first), length_us, k).where(F.col("window_start") >= F.lit(first)))

    run_available(start_stream(counts, each, work_dir, mode="update", follow=follow))
    return rising_words(latest(), length_us, k)


# ---------------------------------------------------------------- parsing helpers

def _numbers_or_problem(recs: DataFrame) -> DataFrame:
    """``seq, received_at, n, problem`` of integer lines; a valid line has no problem."""
    return recs.select("seq", "received_at", parse_int(F.col("line")).alias("n"), int_error(F.col("line")).alias("problem"))


def _pairs_or_problem(recs: DataFrame) -> DataFrame:
    """``seq, received_at, key, n, problem`` of pair lines; a valid line has no problem."""
    return recs.select("seq", "received_at", pair_key(F.col("line")).alias("key"),
                       parse_pair_value(F.col("line")).alias("n"), pair_error(F.col("line")).alias("problem"))


# ---------------------------------------------------------------- count windows

COUNT_EMITS = {
    "sum": ("window_id long, total long", cw.count_window_sum),
    "reduce": ("window_id long, total long", lambda assigned: cw.count_window_fold(assigned, lambda acc, x: acc + x)),
    "sort": ("window_id long, pos int, n int", cw.count_window_sorted),
}


def count_window_job(spark: SparkSession, source: str, work_dir: str, size: int = 5,
                     emit: str | tuple[str, Callable[[DataFrame], DataFrame]] = "sum", console: bool = True,
                     max_files: int | None = None, follow: str | None = None, delay_us: int | None = None) -> DataFrame:
    """Cut integer lines into windows of ``size`` in arrival order and emit each full window.

    ``emit`` is ``sum``, ``reduce`` (left fold with addition), ``sort``, or a
    schema and a function of the windows' rows ``window_id, pos, seq, n``.  An
    invalid line fails the job, naming its seq.  Between steps only the
    unfinished window is kept (see ``streaming.ordered``).
    """
    if isinstance(emit, str) and emit not in COUNT_EMITS:
        raise ValueError(f"emit must be one of {sorted(COUNT_EMITS)} or a schema and a function")
    schema, result = COUNT_EMITS[emit] if isinstance(emit, str) else emit
    recs = _records(spark, source, "seq", "received_at", "line", max_files=max_files)

    def with_unfinished(values, unfinished):
        values = values.select("seq", "received_at", "n")
        return values if unfinished is None else values.unionByName(unfinished)

    def windows(values, unfinished, before, now):
        assigned = cw.assign_count_windows(with_unfinished(values, unfinished), size)
        return result(assigned.withColumn("window_id", F.col("window_id") + before.records // size))

    def keep(values, unfinished, before, now, emitted):
        newest_first = with_unfinished(values, unfinished).orderBy(F.desc("received_at"), F.desc("seq"))
        return newest_first.limit(now.records % size)

    work = OrderedWork(schema, "seq long, received_at timestamp, n int", windows, keep)
    run_in_order(spark, _numbers_or_problem(recs), work_dir, work, _shown(console), follow, delay_us)
    return emitted_rows(spark, work_dir, work)


def count_window_apply_job(spark: SparkSession, source: str, work_dir: str, fn: Callable[[Column], Column] | Callable[[list], list],
                           size: int = 5, python: bool = False, **options) -> DataFrame:
    """Hand each full window's values, in arrival order, to ``fn``, which returns any number of integers.

    ``fn`` maps an array column to an array column, or with ``python`` a list
    to a list.  Other options are those of ``count_window_job``.
    Result: ``window_id, pos, n``, one row per returned integer.
    """
    def apply(assigned):
        lists = cw.window_values(assigned)
        if python:
            return flat_map_python(lists, fn, "values", "n", keep=("window_id",), element_type=T.IntegerType())
        return flat_map_column(lists, fn, "values", "n", keep=("window_id",))

    return count_window_job(spark, source, work_dir, size, ("window_id long, pos int, n int", apply), **options)


# ---------------------------------------------------------------- time windows

def window_sum_job(spark: SparkSession, source: str, work_dir: str, size_us: int, slide_us: int | None = None,
                   keyed: bool = False, console: bool = True, max_files: int | None = None, follow: str | None = None) -> DataFrame:
    """Sum valid values per tumbling or sliding window of ``received_at`` (per key if ``keyed``).

    Spark's windowed aggregation runs in update mode: each batch writes the new
    totals of the windows it touched, and the newest row per window is final.
    An invalid line fails the job with an error naming its seq.
    Result: ``[key,] window_start, window_end, total``.
    """
    recs = _records(spark, source, "seq", "received_at", "line", max_files=max_files)
    parsed = (_pairs_or_problem if keyed else _numbers_or_problem)(recs)
    first_invalid = F.min(F.when(F.col("problem").isNotNull(), F.struct("received_at", "seq", "problem"))).alias("invalid")
    by = ["key"] if keyed else []
    w = (F.window("received_at", micros(size_us)) if not slide_us or slide_us == size_us
         else F.window("received_at", micros(size_us), micros(slide_us)))
    sums = (parsed.groupBy(*by, w.alias("_w")).agg(F.sum(F.col("n").cast("long")).alias("total"), first_invalid)
                  .select(*by, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                          "total", "invalid"))
    schema = ("key string, " if keyed else "") + "window_start timestamp, window_end timestamp, total long"
    invalid = "invalid struct<received_at: timestamp, seq: long, problem: string>"

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{work_dir}/out", batch_id)
        written = spark.read.schema(invalid).parquet(batch_folder(f"{work_dir}/out", batch_id))
        fail_on_invalid(written.where("invalid is not null").select("invalid.*"), "problem")
        _echo(spark, f"{work_dir}/out", batch_id, schema, None, console)

    run_available(start_stream(sums, each, work_dir, mode="update", follow=follow))
    updates = read_batches(spark, f"{work_dir}/out", schema)
    return latest_per_key(updates, [*by, "window_start"], ["window_end", "total"]).select(
        *by, "window_start", "window_end", "total")


# ---------------------------------------------------------------- sessions

def session_sum_job(spark: SparkSession, source: str, work_dir: str, gap_us: int = 10_000_000,
                    keyed: bool = False, console: bool = True, max_files: int | None = None,
                    follow: str | None = None, delay_us: int | None = None) -> DataFrame:
    """Sum each burst of values closed by more than ``gap_us`` without input (per key if ``keyed``).

    Records are taken in arrival order (see ``streaming.ordered``), so a session
    is closed once a settled record lies more than a gap behind its last one.
    Open sessions are kept for the next step and are part of the result as far
    as they have come.  An invalid line fails the job, naming its seq.
    Result: ``[key,] window_start, window_end, total``.
    """
    recs = _records(spark, source, "seq", "received_at", "line", max_files=max_files)
    by = ["key"] if keyed else []
    slots = ("key string, " if keyed else "") + "_first long, _last long, _sum long, _cnt long, _min int, _max int"

    def sessions(values, open_before, before, now):
        fresh = slot_summaries(values, "received_at", gap_us, by)
        merged = merge_sessions(fresh if open_before is None else fresh.unionByName(open_before), gap_us, by)
        return merged.withColumn("is_open", F.col("_last") + int(gap_us) >= F.lit(now.last_us))

    def keep(values, open_before, before, now, emitted):
        return emitted.where("is_open").drop("is_open")

    def show(rows):
        return session_rows(rows.where(~F.col("is_open")) if follow else rows, gap_us, by)

    work = OrderedWork(slots + ", is_open boolean", slots, sessions, keep)
    run_in_order(spark, (_pairs_or_problem if keyed else _numbers_or_problem)(recs), work_dir, work,
                 show if console else None, follow, delay_us)
    closed = emitted_rows(spark, work_dir, work).where(~F.col("is_open")).drop("is_open")
    return session_rows(closed.unionByName(kept_rows(spark, work_dir, work)), gap_us, by)


def session_changes_job(spark: SparkSession, source: str, work_dir: str, gap_us: int = 10_000_000, interval_us: int = 60_000_000,
                        console: bool = True, max_files: int | None = None, follow: str | None = None,
                        delay_us: int | None = None) -> DataFrame:
    """Keep each key's sessions of ``sent_at`` right when lines arrive late, as a log of changes.

    At the end of every interval of ``received_at``, sessions that are no longer
    right are withdrawn and new ones added.  Lines without ``sent_at`` are left
    out; an invalid line fails the job, naming its seq.  An interval that is not
    over yet is part of the result as far as it has come.
    Result: ``published_at, change, key, window_start, window_end, total``.
    """
    recs = _records(spark, source, "seq", "received_at", "sent_at", "line", max_files=max_files)
    parsed = recs.select("seq", "received_at", "sent_at", pair_key(F.col("line")).alias("key"),
                         parse_pair_value(F.col("line")).alias("n"), pair_error(F.col("line")).alias("problem"))

    def emit(values, kept, before, now):
        return change_sessions(values, gap_us, interval_us, kept, now.last_us)

    def keep(values, kept, before, now, emitted):
        return emitted.where("state != 'final'")

    def show(rows):
        return change_rows(rows.where("state = 'final'" if follow else "state in ('final', 'so far')"), gap_us)

    work = OrderedWork(CHANGES_DDL, CHANGES_DDL, emit, keep)
    run_in_order(spark, parsed, work_dir, work, show if console else None, follow, delay_us)
    return change_rows(emitted_rows(spark, work_dir, work).where("state = 'final'").unionByName(
        kept_rows(spark, work_dir, work).where("state = 'so far'")), gap_us)


# ---------------------------------------------------------------- windows of many settings

def window_reduce_job(spark: SparkSession, source: str, work_dir: str, settings: DataFrame, fn: Combine, feed: str = "number_feed",
                      console: bool = True, max_files: int | None = None, follow: str | None = None,
                      delay_us: int | None = None) -> DataFrame:
    """Combine each window's values with ``fn`` in arrival order, for every row of ``settings`` that names the ``feed``.

    ``source`` has integer lines for ``number_feed``, pair lines for
    ``pair_feed``.  ``fn`` must be associative; it gets the running value first.
    An invalid line fails the job, naming its seq.  Between steps only parts of
    unfinished windows are kept.
    Result: ``spec_id, key, window_start, window_end, window_index, result``.
    """
    chosen = [row.asDict() for row in settings.where(F.col("feed") == feed).collect()]
    if not chosen:
        raise ValueError(f"no setting names the feed {feed!r}")
    recs = _records(spark, source, "seq", "received_at", "line", max_files=max_files)
    received = _pairs_or_problem(recs) if feed == "pair_feed" else _numbers_or_problem(recs).withColumn("key", F.lit(""))

    def emit(values, kept, before, now):
        return advance_windows(values, chosen, fn, kept, before.last_us, now.last_us)

    def keep(values, kept, before, now, emitted):
        return emitted.where("state != 'closed'")

    def show(rows):
        return window_rows(rows.where("state = 'closed'" if follow else "state != 'part'"))

    work = OrderedWork(PARTS_DDL, PARTS_DDL, emit, keep)
    run_in_order(spark, received, work_dir, work, show if console else None, follow, delay_us)
    return window_rows(emitted_rows(spark, work_dir, work).where("state = 'closed'").unionByName(
        kept_rows(spark, work_dir, work).where("state = 'open'")))


# ---------------------------------------------------------------- keyed running sums

def pair_running_sum_job(spark: SparkSession, source: str, work_dir: str, console: bool = True,
                         max_files: int | None = None, follow: str | None = None,
                         delay_us: int | None = None) -> DataFrame:
    """Running total per key after every valid pair record, in arrival order (invalid lines are skipped).

    Between steps only each key's total is kept (see ``streaming.ordered``).
    Result: ``seq, key, n, running_total``.
    """
    recs = _records(spark, source, "seq", "received_at", "line", max_files=max_files)
    valid = _pairs_or_problem(recs).where(F.col("problem").isNull()).drop("problem")

    def emit(values, known, before, now):
        summed = ordered_prefix(values, order=("received_at", "seq"), by=["key"], sum_col="n", cut_from=values)
        return _with_earlier(summed, known, "key", "running_total").select("seq", "key", "n", "running_total")

    def keep(values, known, before, now, emitted):
        return _merged_totals(known, values.groupBy("key").agg(F.sum(F.col("n").cast("long")).alias("total")), "key")

    work = OrderedWork("seq long, key string, n int, running_total long", "key string, total long", emit, keep)
    run_in_order(spark, valid, work_dir, work, _shown(console, "key", "running_total"), follow, delay_us)
    return emitted_rows(spark, work_dir, work)


# ---------------------------------------------------------------- event time with a watermark

def watermarked_event_window_sum(spark: SparkSession, source: str, work_dir: str, size_us: int = 10_000_000,
                                 delay: str = "10 seconds", console: bool = True,
                                 max_files: int | None = None, follow: str | None = None) -> DataFrame:
    """Per key, sums per tumbling window of ``sent_at``; rows later than the watermark are dropped.

    The watermark trails the largest ``sent_at`` seen by ``delay``; a row whose
    window has already closed under it no longer counts.  Copies are removed
    first, so a late row still reaches its window while that is open.  Update mode writes new totals per batch; the
    newest row per window is its final total.  Invalid lines and rows without
    ``sent_at`` are skipped.  Result: ``key, window_start, window_end, total``.
    """
    feed = read_feed_stream(spark, source, max_files)
    timed = (feed.where(F.col("sent_at").isNotNull()).select("seq", "sent_at", "line")
                 .dropDuplicates(["seq"]).withWatermark("sent_at", delay))
    parsed = (timed.select("sent_at", pair_key(F.col("line")).alias("key"),
                           parse_pair_value(F.col("line")).alias("n")).where(F.col("n").isNotNull()))
    sums = (parsed.groupBy("key", F.window("sent_at", micros(size_us)).alias("_w"))
                  .agg(F.sum(F.col("n").cast("long")).alias("total"))
                  .select("key", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                          "total"))
    schema = "key string, window_start timestamp, window_end timestamp, total long"

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{work_dir}/out", batch_id)
        _echo(spark, f"{work_dir}/out", batch_id, schema, None, console)

    run_available(start_stream(sums, each, work_dir, mode="update", follow=follow))
    return latest_per_key(read_batches(spark, f"{work_dir}/out", schema), ["key", "window_start"],
                          ["window_end", "total"]).select("key", "window_start", "window_end", "total")


def wall_clock_window_job(spark: SparkSession, source: str, work_dir: str, size_us: int = 10_000_000,
                          keyed: bool = True, idle_ms: int = 2000, console: bool = True,
                          max_files: int | None = None) -> DataFrame:
    """Sum valid values per processing-time window and emit each window when the wall clock closes it.

    Runs with a one-second processing-time trigger until the input is consumed
    and every window has been emitted while the stream sat idle.  Records that
    arrive after their window was emitted are emitted as a further part of it;
    the result adds the parts up.
    Result: ``key, window_start, window_end, total`` (key empty when not keyed).
    """
    from rillet.streaming.wall_clock import run_until_idle, wall_clock_window_sums
    recs = _records(spark, source, "seq", "received_at", "line", max_files=max_files)
    if keyed:
        values = recs.select("received_at", pair_key(F.col("line")).alias("key"),
                             parse_pair_value(F.col("line")).alias("n")).where(F.col("n").isNotNull())
    else:
        values = recs.select("received_at", parse_int(F.col("line")).alias("n")).where(F.col("n").isNotNull())
    sums = wall_clock_window_sums(values, size_us, idle_ms, key_col="key" if keyed else None)
    schema = "key string, window_start timestamp, window_end timestamp, total long"

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{work_dir}/out", batch_id)
        _echo(spark, f"{work_dir}/out", batch_id, schema, None, console)

    query = (sums.writeStream.outputMode("append").foreachBatch(each)
                 .option("checkpointLocation", f"{work_dir}/checkpoint")
                 .trigger(processingTime="1 second").start())
    run_until_idle(query)
    emitted = read_batches(spark, f"{work_dir}/out", schema)
    return emitted.groupBy("key", "window_start", "window_end").agg(F.sum("total").alias("total"))
