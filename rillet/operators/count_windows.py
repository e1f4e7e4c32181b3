"""Count windows: consecutive groups of ``size`` records in arrival order.

A record's window is ``position div size``, its place in it ``position mod
size``; the short last window of each group is dropped.  Positions come from
``ordering.ordered_prefix``, which splits hot keys and never sorts the whole
input in one task.  Window contents are gathered with ``collect_list``, which is
bounded by ``size``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.ordering import ordered_prefix

ARRIVAL_ORDER = ("received_at", "seq")


def assign_count_windows(values: DataFrame, size: int = 5, by: Sequence[str] = (),
                         order: Sequence[str] = ARRIVAL_ORDER, value_col: str = "n",
                         buckets: int | None = None, cut_from: DataFrame | None = None) -> DataFrame:
    """Rows of full windows only: ``*by, seq, n, window_id, pos``.

    ``cut_from`` optionally gives a cheap source of the order column for the
    range cut (see ``ordering.range_buckets``).
    """
    if size < 1:
        raise ValueError("count window size must be positive")
    by = list(by)
    numbered = ordered_prefix(values, order=order, by=by, pos_col="_p", buckets=buckets, cut_from=cut_from)
    full_rows = F.col("_group_rows") - F.col("_group_rows") % size
    return (numbered.where(F.col("_p") < full_rows)
                  .select(*by, "seq", value_col,
                          F.expr(f"_p div {int(size)}").cast("long").alias("window_id"),
                          (F.col("_p") % size).cast("int").alias("pos")))


def window_values(assigned: DataFrame, by: Sequence[str] = (), value_col: str = "n") -> DataFrame:
    """One row per full window with its values in arrival order: ``*by, window_id, values``."""
    by = list(by)
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("pos", value_col))), lambda s: s[value_col])
    return assigned.groupBy(*by, "window_id").agg(ordered.alias("values"))


def fold_values(values: Column, fn: Callable[[Column, Column], Column], widen: str = "long") -> Column:
    """Left fold of an array seeded with its first element, in array order."""
    vals = F.transform(values, lambda v: v.cast(widen))
    return F.aggregate(F.slice(vals, 2, F.greatest(F.size(vals) - 1, F.lit(0))), F.get(vals, 0), fn)


def count_window_sum(assigned: DataFrame, by: Sequence[str] = (), value_col: str = "n") -> DataFrame:
    """64-bit sum per full window (partial aggregation, no value lists)."""
    by = list(by)
    return assigned.groupBy(*by, "window_id").agg(F.sum(F.col(value_col).cast("long")).alias("total"))


def count_window_fold(assigned: DataFrame, fn: Callable[[Column, Column], Column],
                      by: Sequence[str] = (), value_col: str = "n", out: str = "total") -> DataFrame:
    """Fold each full window's values in arrival order with ``fn(acc, x)``."""
    by = list(by)
    return (window_values(assigned, by, value_col)
            .select(*by, "window_id", fold_values(F.col("values"), fn).alias(out)))


def count_window_sorted(assigned: DataFrame, by: Sequence[str] = (), value_col: str = "n") -> DataFrame:
    """Each full window's values in ascending numeric order: ``*by, window_id, pos, n``."""
    by = list(by)
    sorted_vals = assigned.groupBy(*by, "window_id").agg(F.sort_array(F.collect_list(value_col)).alias("_v"))
    return sorted_vals.select(*by, "window_id", F.posexplode("_v").alias("pos", value_col))
