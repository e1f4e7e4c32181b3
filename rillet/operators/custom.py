"""Caller-supplied logic: map, flat-map, window reduce and whole-window apply.

Each operator takes either a Spark ``Column`` function, which stays inside the
JVM, or a plain Python function, which runs in Arrow batches through a pandas
UDF.  Prefer Column functions; use Python only for logic Spark cannot express.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators.time_windows import micros
from rillet.session import ship_package


def map_column(df: DataFrame, fn: Callable[[Column], Column], col: str = "line", out: str = "value",
               keep: Sequence[str] = ("seq",)) -> DataFrame:
    """One row in, one row out, with a Column function."""
    return df.select(*keep, fn(F.col(col)).alias(out))


def map_python(df: DataFrame, fn: Callable[[str], str | None], col: str = "line", out: str = "value",
               keep: Sequence[str] = ("seq",), return_type: T.DataType = T.StringType()) -> DataFrame:
    """One row in, one row out, with a Python function applied per Arrow batch.

    Null inputs give null; a null result is kept.
    """
    ship_package(df.sparkSession)

    @F.pandas_udf(return_type)
    def apply(s: pd.Series) -> pd.Series:
        return s.map(lambda v: None if v is None else fn(v))

    return df.select(*keep, apply(F.col(col)).alias(out))


def flat_map_column(df: DataFrame, fn: Callable[[Column], Column], col: str = "line", out: str = "value",
                    keep: Sequence[str] = ("seq",)) -> DataFrame:
    """One row in, any number out (``fn`` returns an array Column); keeps each output's position."""
    return df.select(*keep, F.posexplode(fn(F.col(col))).alias("pos", out))


def flat_map_python(df: DataFrame, fn: Callable[[str], list], col: str = "line", out: str = "value",
                    keep: Sequence[str] = ("seq",), element_type: T.DataType = T.StringType()) -> DataFrame:
    """One row in, any number out, with a Python function returning a list."""
    ship_package(df.sparkSession)

    @F.pandas_udf(T.ArrayType(element_type))
    def apply(s: pd.Series) -> pd.Series:
        return s.map(lambda v: [] if v is None else list(fn(v)))

    return df.select(*keep, F.posexplode(apply(F.col(col))).alias("pos", out))


def window_reduce(df: DataFrame, ts_col: str, size_us: int, fn: Callable[[Column, Column], Column],
                  by: Sequence[str] = (), value_col: str = "n", out: str = "result",
                  slide_us: int | None = None, chunk: int = 4096) -> DataFrame:
    """Combine each ``(key, time window)``'s values with an associative, commutative ``fn``.

    Values are folded per ``chunk`` consecutive record numbers, those results
    per ``chunk`` of them, and so on, so no list outgrows ``chunk`` until a
    window spans more than ``chunk`` cubed records (69 billion).
    """
    by = list(by)
    if slide_us is None or slide_us == size_us:
        w = F.window(F.col(ts_col), micros(size_us))
    else:
        w = F.window(F.col(ts_col), micros(size_us), micros(slide_us))

    def fold(arr: Column) -> Column:
        return F.aggregate(F.slice(arr, 2, F.greatest(F.size(arr) - 1, F.lit(0))), F.get(arr, 0), fn)

    parts = df.select(*by, w.alias("_w"), F.col("seq").alias("_at"), F.col(value_col).alias("_part"))
    for _ in range(2):
        parts = (parts.withColumn("_at", F.floor(F.col("_at") / int(chunk))).groupBy(*by, "_w", "_at")
                      .agg(fold(F.collect_list("_part")).alias("_part")))
    final = parts.groupBy(*by, "_w").agg(fold(F.collect_list("_part")).alias(out))
    return final.select(*by, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), out)


def window_apply(df: DataFrame, ts_col: str, size_us: int,
                 fn: Callable[[object, pd.Timestamp, pd.Timestamp, list], list],
                 by: Sequence[str] = ("key",), value_col: str = "n",
                 element_type: T.DataType = T.IntegerType()) -> DataFrame:
    """Hand each ``(key, window)``'s values to ``fn(key, start, end, values) -> list``.

    Output: ``*by, window_start, window_end, pos, <value_col>``, one row per
    returned element.  Windows are gathered on the JVM (``collect_list``, in
    arrival order) and passed to ``fn`` in Arrow batches of many windows, so
    small windows cost no per-group task overhead.  ``fn`` sees a whole window
    by definition, so the largest window must fit in one task's memory.
    With several ``by`` columns the key is passed as a tuple.
    """
    by = list(by)
    win = F.window(F.col(ts_col), micros(size_us))
    order_cols = [c for c in ("received_at", "seq") if c in df.columns]
    item = F.struct(*[F.col(c) for c in order_cols], F.col(value_col).alias("_v"))
    windows = (df.groupBy(*by, win.alias("_w"))
                 .agg(F.transform(F.array_sort(F.collect_list(item)), lambda x: x["_v"]).alias("_vals")))
    ship_package(df.sparkSession)

    @F.pandas_udf(T.ArrayType(element_type))
    def apply(keys: pd.DataFrame, starts: pd.Series, ends: pd.Series, vals: pd.Series) -> pd.Series:
        key_rows = list(keys.itertuples(index=False, name=None))
        return pd.Series([list(fn(k if len(k) > 1 else k[0], s, e, list(v)))
                          for k, s, e, v in zip(key_rows, starts, ends, vals)])

    key_struct = F.struct(*[F.col(c) for c in by]) if by else F.struct(F.lit(None).alias("_none"))
    applied = windows.select(*by, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                             apply(key_struct, F.col("_w.start"), F.col("_w.end"), F.col("_vals")).alias("_out"))
    return applied.select(*by, "window_start", "window_end", F.posexplode("_out").alias("pos", value_col))
