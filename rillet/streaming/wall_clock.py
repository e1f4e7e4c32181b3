"""Processing-time windows that close on the wall clock.

A watermark only advances when data arrives, so an idle stream never releases
its last window.  Here each ``(key, window)`` is a state group with a
processing-time timeout: the timeout is re-armed to the later of the window's
end and a short idle delay after each update, and fires even when no data
arrives, emitting the window's total.  Groups are single windows, so windows
close in parallel and no task holds a whole key.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rillet.operators.time_windows import micros
from rillet.session import ship_package

OUTPUT = "key string, window_start timestamp, window_end timestamp, total long"


def _close_on_clock(idle_ms: int):
    def update(group, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        key, start, end = group
        if state.hasTimedOut:
            (total,) = state.get
            state.remove()
            yield pd.DataFrame({"key": [key], "window_start": [start], "window_end": [end], "total": [total]})
            return
        total = state.get[0] if state.exists else 0
        for pdf in pdfs:
            total += int(pdf["n"].astype("int64").sum())
        state.update((total,))
        end_ms = int(pd.Timestamp(end).timestamp() * 1000)
        state.setTimeoutDuration(max(idle_ms, end_ms - int(time.time() * 1000)))
        yield pd.DataFrame({"key": pd.Series([], dtype=object), "window_start": pd.Series([], dtype="datetime64[us]"),
                            "window_end": pd.Series([], dtype="datetime64[us]"), "total": pd.Series([], dtype="int64")})
    return update


def wall_clock_window_sums(values: DataFrame, size_us: int, idle_ms: int = 2000, ts_col: str = "received_at",
                           key_col: str | None = "key") -> DataFrame:
    """Streaming ``key, window_start, window_end, total`` emitted when the wall clock closes each window."""
    ship_package(values.sparkSession)
    w = F.window(F.col(ts_col), micros(size_us))
    key = F.col(key_col) if key_col else F.lit("")
    framed = values.select(key.alias("key"), w.start.alias("window_start"), w.end.alias("window_end"), "n")
    return framed.groupBy("key", "window_start", "window_end").applyInPandasWithState(
        _close_on_clock(idle_ms), OUTPUT, "total long", "append", GroupStateTimeout.ProcessingTimeTimeout)


def run_until_idle(query: StreamingQuery, quiet_s: float = 3.0) -> None:
    """Let a processing-time query run until it has had no input and no open state for ``quiet_s``."""
    calm_since = None
    while True:
        if query.exception() is not None:
            raise RuntimeError(f"streaming job failed: {query.exception()}")
        p = query.lastProgress
        if p:
            open_rows = sum(op.get("numRowsTotal", 0) for op in p.get("stateOperators", [])
                            if "dedup" not in op.get("operatorName", "").lower())
            if p.get("numInputRows", 0) == 0 and open_rows == 0 and p.get("batchId", -1) >= 0:
                calm_since = calm_since or time.time()
                if time.time() - calm_since >= quiet_s:
                    query.stop()
                    return
            else:
                calm_since = None
        time.sleep(0.5)
