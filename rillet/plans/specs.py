"""Window sums driven by the ``window_specs`` settings table.

The settings table is small configuration (one row per window setting), so it
is read once on the driver.  Each feed is de-duplicated and parsed for all of
its settings together:

* time windows and sessions start from sums per key and *slot*, whose width
  divides every length, slide and gap, so that no window cuts a slot.  They are
  joined to wider slots once for all settings that can do with those;
* count windows start from sums of as many neighbours as divide every size.

These sums are stored; each setting adds them up to its own windows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.count_windows import ARRIVAL_ORDER
from rillet.operators.ordering import ordered_prefix
from rillet.operators.setting_windows import slot_width
from rillet.operators.time_windows import merge_sessions, session_rows, slot_summaries, wider_slots, window_sum
from rillet.plans.inputs import arrival_times, numbers, pairs
from rillet.session import scratch_path
from rillet.sources.feeds import read_table

OUTPUT = ["spec_id", "key", "window_start", "window_end", "window_index", "total"]
KINDS = ("count", "tumbling", "sliding", "session")


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _time_sums(slots: DataFrame, width_us: int, spec: dict, by: Sequence[str]) -> DataFrame:
    """Windows or sessions of one setting from slots of ``width_us``: ``*by, window_start, window_end, total``."""
    if spec["kind"] == "session":
        gap = int(spec["gap_us"])
        return session_rows(merge_sessions(slots, gap, by), gap, by)
    sums = slots.select(*by, F.timestamp_micros("_first").alias("at"), F.col("_sum").alias("n"))
    slide = int(spec["slide_us"]) if spec["kind"] == "sliding" else None
    return window_sum(sums, "at", int(spec["size_us"]), slide, by=by, summed_us=width_us)


def _all_time_sums(values: DataFrame, specs: Sequence[dict]) -> list[tuple[dict, DataFrame]]:
    """Each setting with its windows or sessions.  Settings that need slots of the same width share them."""
    finest = (tuple(c for c in values.columns if c == "key"), slot_width(specs))
    slots = {finest: _stored(slot_summaries(values, "received_at", finest[1], finest[0]).drop("_cnt", "_min", "_max"), "slots")}
    needed = [(("key",) if spec["keyed"] else (), slot_width([spec])) for spec in specs]
    for by, width in set(needed) - {finest}:
        wider = wider_slots(slots[finest], width, by)
        slots[by, width] = _stored(wider, "slots") if needed.count((by, width)) > 1 else wider
    return [(spec, _time_sums(slots[by, width], width, spec, by)) for spec, (by, width) in zip(specs, needed)]


def _count_parts(values: DataFrame, size: int, by: Sequence[str], cut_from: DataFrame | None) -> DataFrame:
    """Sums of each ``size`` neighbours in arrival order: ``*by, part, records, total``."""
    placed = ordered_prefix(values, order=ARRIVAL_ORDER, by=by, pos_col="_p", cut_from=cut_from)
    return placed.groupBy(*by, F.expr(f"_p div {size}").alias("part")).agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("n").cast("long")).alias("total"))


def _count_sums(parts: DataFrame, size: int, parts_each: int, by: Sequence[str]) -> DataFrame:
    """Full windows of ``size`` records: ``*by, window_index, total``."""
    windows = parts.groupBy(*by, F.expr(f"part div {parts_each}").alias("window_index")).agg(
        F.sum("records").alias("records"), F.sum("total").alias("total"))
    return windows.where(F.col("records") == size).drop("records")


def feed_sums(values: DataFrame, specs: Sequence[dict], cut_from: DataFrame | None = None) -> list[DataFrame]:
    """Window sums of each setting over the parsed values of one feed (``key`` present when keyed)."""
    found = []
    timed = [spec for spec in specs if spec["kind"] != "count"]
    if timed and len(timed) < len(specs):
        values = _stored(values, "values")  # both kinds of windows start from them
    if timed:
        found += _all_time_sums(values, timed)
    for by in ([], ["key"]):
        sizes = {spec["spec_id"]: int(spec["count_size"]) for spec in specs if spec["kind"] == "count" and bool(spec["keyed"]) == bool(by)}
        if not sizes:
            continue
        if min(sizes.values()) < 1:
            raise ValueError("count window size must be positive")
        shared = math.gcd(*sizes.values())
        parts = _stored(_count_parts(values, shared, by, cut_from), "count-parts")
        found += [(spec, _count_sums(parts, sizes[spec["spec_id"]], sizes[spec["spec_id"]] // shared, by))
                  for spec in specs if spec["spec_id"] in sizes]
    types = {"key": "string", "window_start": "timestamp", "window_end": "timestamp", "window_index": "long"}
    return [sums.withColumns({name: F.lit(None).cast(kind) for name, kind in types.items() if name not in sums.columns}
                             | {"spec_id": F.lit(int(spec["spec_id"])).cast("long")}).select(*OUTPUT) for spec, sums in found]


def window_sums_by_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """``spec_id, key, window_start, window_end, window_index, total`` for every setting."""
    specs = [r.asDict() for r in read_table(spark, data_dir, "window_specs").orderBy("spec_id").collect()]
    feeds = {"number_feed": numbers(spark, data_dir), "pair_feed": pairs(spark, data_dir)}
    for spec in specs:
        if spec["feed"] not in feeds:
            raise ValueError(f"setting {spec['spec_id']} names unknown feed {spec['feed']!r}")
        if spec["kind"] not in KINDS:
            raise ValueError(f"unknown window kind {spec['kind']!r} in setting {spec['spec_id']}")
    parts = [sums for name, values in feeds.items()
             for sums in feed_sums(values, [s for s in specs if s["feed"] == name], arrival_times(spark, data_dir, name))]
    return reduce(DataFrame.unionByName, parts)
