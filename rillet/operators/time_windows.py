"""Time windows over a timestamp column: tumbling, sliding and session.

Windows are aligned to the Unix epoch and half-open ``[start, end)``; empty
windows produce nothing.  Tumbling and sliding windows use Spark's ``window``
with a partial and a final aggregate, so a hot key or a busy window is combined
map-side before the shuffle.

Sessions close after more than ``gap`` without a record (records exactly one
gap apart share a session); a session ends one gap after its last record.
``sessionize`` first reduces every ``(key, gap-wide slot)`` to its first and
last instant and partial aggregates: any two records in one slot are less than
a gap apart, so they always share a session.  Only those slot summaries, at
most ``span / gap`` per key however dense the data, are then chained in time
order, which keeps a hot key from dragging all its rows through one sort.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: How the columns of ``slot_summaries`` are put together; callers may drop those after ``_sum``.
SUMMARIES = {"_first": F.min, "_last": F.max, "_sum": F.sum, "_cnt": F.sum, "_min": F.min, "_max": F.max}


def micros(interval_us: int) -> str:
    """A Spark interval string for a whole number of microseconds."""
    return f"{int(interval_us)} microseconds"


def window_aggregate(df: DataFrame, ts_col: str, size_us: int, slide_us: int | None = None,
                     by: Sequence[str] = (), aggs: Sequence[Column] = ()) -> DataFrame:
    """Aggregate per ``(*by, window)``; output ``*by, window_start, window_end, <aggs>``."""
    by = list(by)
    if slide_us is None or slide_us == size_us:
        w = F.window(F.col(ts_col), micros(size_us))
    else:
        w = F.window(F.col(ts_col), micros(size_us), micros(slide_us))
    grouped = df.groupBy(*by, w.alias("_w")).agg(*aggs)
    rest = [c for c in grouped.columns if c not in by and c != "_w"]
    return grouped.select(*by, F.col("_w.start").alias("window_start"),
                          F.col("_w.end").alias("window_end"), *rest)


def window_sum(df: DataFrame, ts_col: str, size_us: int, slide_us: int | None = None,
               by: Sequence[str] = (), value_col: str = "n", out: str = "total", summed_us: int | None = None) -> DataFrame:
    """64-bit sum per window (and key).

    For sliding windows, records are first summed up in panes that no window
    cuts, so a record is not copied for every window that covers it.
    ``summed_us`` says that ``df`` holds such sums: one row per group and
    epoch-aligned slot of that width.  Slots as wide as a pane are taken as they are.
    """
    by = list(by)
    sliding = slide_us is not None and slide_us != size_us
    pane_us = math.gcd(int(size_us), int(slide_us)) if sliding else int(size_us)
    value = F.col(value_col).cast("long")
    if summed_us == pane_us:
        panes = (df.select(*by, F.window(F.col(ts_col), micros(pane_us)).alias("_w"), value.alias(out))
                   .select(*by, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), out))
    else:
        panes = window_aggregate(df, ts_col, pane_us, None, by, [F.sum(value).alias(out)])
    if sliding:
        return window_aggregate(panes, "window_start", size_us, slide_us, by, [F.sum(out).alias(out)])
    return panes


def slot_summaries(df: DataFrame, ts_col: str, gap_us: int, by: Sequence[str] = (),
                   value_col: str = "n") -> DataFrame:
    """Reduce records to one interval per ``(*by, gap-wide slot)``.

    Columns: ``*by, _first, _last`` (epoch microseconds), ``_sum, _cnt, _min, _max``.
    Records in one slot are less than a gap apart, so a slot never spans two
    sessions; partial aggregation happens map-side.
    """
    by = list(by)
    t = F.unix_micros(F.col(ts_col))
    v = F.col(value_col)
    return (df.where(F.col(ts_col).isNotNull())
              .groupBy(*by, F.floor(t / F.lit(int(gap_us))).alias("_slot"))
              .agg(F.min(t).alias("_first"), F.max(t).alias("_last"), F.sum(v.cast("long")).alias("_sum"),
                   F.count(F.lit(1)).alias("_cnt"), F.min(v).alias("_min"), F.max(v).alias("_max"))
              .drop("_slot"))


def wider_slots(slots: DataFrame, width_us: int, by: Sequence[str] = ()) -> DataFrame:
    """Join the slots of ``slot_summaries`` to slots of ``width_us``, a multiple of their width."""
    start = F.col("_first") - F.pmod("_first", F.lit(int(width_us)))
    return (slots.groupBy(*by, start.alias("_slot"))
                 .agg(*(joined(name).alias(name) for name, joined in SUMMARIES.items() if name in slots.columns))
                 .drop("_slot"))


def merge_sessions(intervals: DataFrame, gap_us: int, by: Sequence[str] = ()) -> DataFrame:
    """Chain intervals ``(_first, _last, _sum, _cnt, _min, _max)`` into sessions.

    An interval starts a new session when its first instant is more than
    ``gap_us`` after the latest instant of all earlier intervals of its group.
    Output has the same columns, one row per session.
    """
    by = list(by)
    in_time = Window.partitionBy(*by).orderBy("_first", "_last")
    reach = F.max("_last").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = intervals.withColumn(
        "_start", F.when(reach.isNull() | (F.col("_first") - reach > int(gap_us)), F.col("_first")))
    labelled = starts.withColumn(
        "_session", F.last("_start", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    return (labelled.groupBy(*by, "_session")
                    .agg(*(joined(name).alias(name) for name, joined in SUMMARIES.items() if name in intervals.columns and name != "_first"))
                    .withColumnRenamed("_session", "_first"))


def session_rows(sessions: DataFrame, gap_us: int, by: Sequence[str] = (), stats: bool = False) -> DataFrame:
    """Public session columns: ``*by, window_start, window_end, [records,] total[, min_n, max_n]``."""
    by = list(by)
    cols = [*by, F.timestamp_micros(F.col("_first")).alias("window_start"),
            F.timestamp_micros(F.col("_last") + F.lit(int(gap_us))).alias("window_end")]
    if stats:
        cols += [F.col("_cnt").alias("records"), F.col("_sum").alias("total"),
                 F.col("_min").alias("min_n"), F.col("_max").alias("max_n")]
    else:
        cols += [F.col("_sum").alias("total")]
    return sessions.select(*cols)


def sessionize(df: DataFrame, ts_col: str, gap_us: int, by: Sequence[str] = (),
               value_col: str = "n", stats: bool = False) -> DataFrame:
    """Sessions per ``by`` group: ``*by, window_start, window_end, total``.

    With ``stats`` also ``records, min_n, max_n``.  Exact for any input order.
    """
    slots = slot_summaries(df, ts_col, gap_us, by, value_col)
    return session_rows(merge_sessions(slots, gap_us, by), gap_us, by, stats)
