"""Windows of many settings at once, each combined by a caller's function in arrival order.

The function ``g`` must be associative, nothing else: ``g(a, b) = b`` gives the
latest value.  Records are numbered in arrival order and read once.  Up to 4,096
neighbours are folded together, then those results, so no list grows with a hot
key.  All time settings share the same short *slots*, whose width divides every
length, slide and gap:

* tumbling and sliding windows are put together from *panes* of slots.  Folding
  each run of panes from both ends gives every window from two values, so a
  record is not copied for each window that covers it;
* sessions chain slots, which are too short to hold a gap;
* count windows get parts of their own.

A stream keeps the parts of unfinished windows and hands them to the next call.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.operators.ordering import ordered_prefix
from rillet.session import checkpoint_root

Combine = Callable[[Column, Column], Column]

GROUP = ["keyed", "key"]
#: A part of a window (``part``), or the result of an unfinished (``open``) or finished (``closed``) one.
#: In results, ``first_us`` and ``last_us`` are the window's bounds and ``part`` is its index; both null where a kind has none.
PARTS_DDL = ("spec_id long, keyed boolean, key string, part long, first_us long, first_seq long, last_us long, "
             "n long, result int, state string")
#: Values folded at once.
CHUNK = 4096


def _either(g: Combine) -> Combine:
    """``g``, with null for "nothing there"."""
    return lambda a, b: F.when(a.isNull(), b).when(b.isNull(), a).otherwise(g(a, b).cast("int"))


def _whole(value: str, width: str) -> str:
    """SQL for the number of whole ``width`` below a 64-bit ``value``, exact also before 1970."""
    return f"(({value}) - pmod({value}, {width})) div {width}"


def _merged(rows: DataFrame, by: Sequence[str], g: Combine) -> DataFrame:
    """Fold ``result`` of the rows of each group in the order of their first records."""
    values = F.transform(F.array_sort(F.collect_list(F.struct("first_us", "first_seq", "result"))), lambda row: row["result"])
    return (rows.groupBy(*by).agg(F.min(F.struct("first_us", "first_seq")).alias("_first"), F.max("last_us").alias("last_us"),
                                  F.sum("n").alias("n"), values.alias("_values"))
                .select(*by, "_first.*", "last_us", "n",
                        F.aggregate(F.slice("_values", 2, F.size("_values")), F.get("_values", F.lit(0)), _either(g)).alias("result")))


def slot_width(settings: Sequence[dict]) -> int:
    """The widest slot in microseconds that divides all lengths, slides and gaps."""
    return math.gcd(*(int(s[name]) for s in settings for name in ("size_us", "slide_us", "gap_us") if s[name])) or 1


def _table(spark: SparkSession, settings: Sequence[dict], kinds: Sequence[str], schema: str, row: Callable[[dict], tuple]) -> DataFrame:
    """The settings of some kinds as a small table ``keyed, spec_id`` and further columns."""
    rows = [(bool(s["keyed"]), int(s["spec_id"]), *row(s)) for s in settings if s["kind"] in kinds]
    return spark.createDataFrame(rows, f"keyed boolean, spec_id long, {schema}")


def _fresh_parts(records: DataFrame, settings: Sequence[dict], g: Combine, kept: DataFrame | None) -> DataFrame:
    """Parts of new records: one per slot, and one per count window."""
    spark = records.sparkSession
    kinds = F.explode(F.array(*map(F.lit, sorted({bool(s["keyed"]) for s in settings}))))
    dealt = records.select("*", kinds.alias("keyed")).withColumn("key", F.when(F.col("keyed"), F.col("key")).otherwise(""))
    numbered = ordered_prefix(dealt, order=("received_at", "seq"), by=GROUP, pos_col="pos", cut_from=records)
    numbered = numbered.withColumn("us", F.unix_micros("received_at"))
    parts = numbered.select(*GROUP, F.lit(None).cast("long").alias("spec_id"), F.expr(_whole("us", f"{slot_width(settings)}L")).alias("part"),
                            "pos", "us", "seq", "n")
    counts = _table(spark, settings, ["count"], "size long", lambda s: (int(s["count_size"]),))
    if any(s["kind"] == "count" for s in settings):
        in_windows = numbered.join(counts, "keyed")
        if kept is not None:
            seen = kept.where("state = 'part'").join(counts, ["keyed", "spec_id"]).groupBy("spec_id", *GROUP).agg(
                F.max(F.expr("part * size + n")).alias("seen"))
            in_windows = in_windows.join(seen, ["spec_id", *GROUP], "left").withColumn("pos", F.col("pos") + F.coalesce("seen", F.lit(0)))
        parts = parts.unionByName(in_windows.select(*GROUP, "spec_id", F.expr("pos div size").alias("part"), "pos", "us", "seq", "n"))
    rows = parts.select("spec_id", *GROUP, "part", F.expr(f"pos div {CHUNK}").alias("chunk"), F.col("us").alias("first_us"), F.col("seq").alias("first_seq"),
                        F.col("us").alias("last_us"), F.lit(1).cast("long").alias("n"), F.col("n").cast("int").alias("result"))
    chunks = _merged(rows, ["spec_id", *GROUP, "part", "chunk"], g)
    checkpoint_root(spark)
    return _merged(chunks, ["spec_id", *GROUP, "part"], g).checkpoint()  # small, and every kind of window starts from it


def _pane_windows(slots: DataFrame, settings: Sequence[dict], g: Combine) -> DataFrame:
    """Tumbling and sliding windows from slots: ``spec_id, keyed, key, first_us, last_us, result`` with the windows' bounds.

    A window of ``panes`` panes starts in one block of as many panes and ends in
    that block or the next: its result is the first block's panes from its start
    on, then the next block's panes up to its end.
    """
    def shape(s: dict) -> tuple[int, int, int]:
        slide = int(s["slide_us"] or s["size_us"])
        pane = math.gcd(int(s["size_us"]), slide)
        return pane, int(s["size_us"]) // pane, slide

    table = _table(slots.sparkSession, settings, ["tumbling", "sliding"], "pane_us long, panes long, slide_us long", shape)
    by = ["spec_id", *GROUP, "pane_us", "panes", "slide_us"]
    in_panes = slots.drop("spec_id", "part").join(table, "keyed").withColumn("pane", F.expr(_whole("first_us", "pane_us")))
    panes = _merged(in_panes, [*by, "pane"], g)
    blocks = (panes.groupBy(*by, F.expr(_whole("pane", "panes")).alias("block"))
                   .agg(F.map_from_entries(F.collect_list(F.struct(F.expr("pmod(pane, panes)"), "result"))).alias("found"))
                   .withColumn("onward", F.transform(F.sequence(F.lit(0).cast("long"), F.col("panes") - 1), lambda i: F.element_at("found", i)))
                   .withColumn("up_to", F.col("onward")).drop("found"))
    both, reach, longest = _either(g), 1, max([shape(s)[1] for s in settings if s["kind"] in ("tumbling", "sliding")], default=1)
    while reach < longest:  # each step doubles the number of panes that a value covers
        step = F.lit(reach)
        blocks = (blocks.withColumn("onward", F.transform("onward", lambda x, i: both(x, F.get("onward", i + step))))
                        .withColumn("up_to", F.transform("up_to", lambda x, i: both(F.get("up_to", i - step), x))))
        reach *= 2
    nothing = F.lit(None).cast("array<int>")
    halves = blocks.select(*by, "block", "onward", nothing.alias("up_to")).unionByName(
        blocks.where("panes > 1").select(*by, (F.col("block") - 1).alias("block"), nothing.alias("onward"), "up_to"))
    met = halves.groupBy(*by, "block").agg(F.max("onward").alias("onward"), F.max("up_to").alias("up_to"))
    results = F.transform(F.sequence(F.lit(0), F.col("panes").cast("int") - 1), lambda i: both(F.get("onward", i), F.get("up_to", i - 1)))
    windows = met.select(*by, "block", F.posexplode(results).alias("at", "result")).where("result is not null")
    start = F.expr("(block * panes + at) * pane_us")
    return (windows.withColumn("first_us", start).where("pmod(first_us, slide_us) = 0")
                   .withColumn("last_us", F.expr("first_us + panes * pane_us")).select("spec_id", *GROUP, "first_us", "last_us", "result"))


def _sessions(slots: DataFrame, unfinished: DataFrame | None, settings: Sequence[dict], g: Combine) -> DataFrame:
    """Sessions from slots and unfinished sessions, as parts with the times of their first and last record."""
    table = _table(slots.sparkSession, settings, ["session"], "gap_us long", lambda s: (int(s["gap_us"]),))
    rows = slots.drop("spec_id", "part").join(table, "keyed")
    if unfinished is not None:
        rows = rows.unionByName(unfinished.drop("part").join(table, ["keyed", "spec_id"]))
    by = ["spec_id", *GROUP, "gap_us"]
    in_time = Window.partitionBy(*by).orderBy("first_us", "first_seq")
    silent = F.col("first_us") - F.max("last_us").over(in_time.rowsBetween(Window.unboundedPreceding, -1)) > F.col("gap_us")
    chained = (rows.withColumn("_start", F.when(F.coalesce(silent, F.lit(True)), F.col("first_us")))
                   .withColumn("_start", F.last("_start", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0))))
    chunk = F.expr(f"first_us div {CHUNK * slot_width(settings)}L")
    return _merged(_merged(chained.withColumn("_chunk", chunk), [*by, "_start", "_chunk"], g), [*by, "_start"], g).drop("_start")


def advance_windows(records: DataFrame, settings: Sequence[dict], g: Combine, kept: DataFrame | None = None,
                    before_us: int | None = None, now_us: int | None = None) -> DataFrame:
    """Windows that new ``records`` (``seq, received_at, key, n``) finish or leave open, and the parts to keep.

    ``kept`` are the parts and open windows of the previous call, which had seen
    all records up to ``before_us``; this one has seen all up to ``now_us``.
    Output: see ``PARTS_DDL``.  Rows that are not ``closed`` are the next call's ``kept``.
    """
    now = F.lit(now_us).cast("long") if now_us is not None else F.lit(2 ** 62)
    past = F.lit(before_us if before_us is not None else -2 ** 62).cast("long")
    old = None if kept is None else kept.where("state = 'part'")
    merged = fresh = _fresh_parts(records, settings, g, kept)
    sessions_before = None
    if old is not None:
        session_ids = [int(s["spec_id"]) for s in settings if s["kind"] == "session"]
        is_session = F.coalesce(F.col("spec_id").isin(session_ids), F.lit(False))
        sessions_before = old.where(is_session).drop("state")
        merged = _merged(fresh.unionByName(old.where(~is_session).drop("state")), ["spec_id", *GROUP, "part"], g)
    slots, fresh_slots, nothing = merged.where("spec_id is null"), fresh.where("spec_id is null"), F.lit(None).cast("long")

    def output(rows: DataFrame, state: Column | str) -> DataFrame:
        missing = {name: F.lit(None).cast("long") for name in ("part", "first_seq", "n") if name not in rows.columns}
        state = F.lit(state) if isinstance(state, str) else state
        return rows.withColumns(missing | {"state": state}).select("spec_id", *GROUP, "part", "first_us", "first_seq", "last_us", "n", "result", "state")

    found = []
    longest = max([int(s["size_us"]) for s in settings if s["size_us"]], default=None)
    if longest is not None:
        windows = _pane_windows(slots, settings, g).where(F.col("last_us") > past)
        found += [output(windows, F.when(F.col("last_us") <= now, "closed").otherwise("open")),
                  output(slots.where(F.col("first_us") > now - longest), "part")]
    if any(s["kind"] == "session" for s in settings):
        sessions = _sessions(fresh_slots, sessions_before, settings, g)
        ended = sessions.withColumns({"last_us": F.col("last_us") + F.col("gap_us"), "first_seq": nothing})
        found += [output(ended, F.when(F.col("last_us") >= now, "open").otherwise("closed")),
                  output(sessions.where(F.col("last_us") + F.col("gap_us") >= now), "part")]
    if any(s["kind"] == "count" for s in settings):
        sizes = _table(records.sparkSession, settings, ["count"], "size long", lambda s: (int(s["count_size"]),))
        counted = merged.join(sizes, ["keyed", "spec_id"])
        full, newest = F.col("n") == F.col("size"), F.col("part") == F.max("part").over(Window.partitionBy("spec_id", *GROUP))
        # After a full window, the empty one that follows tells how many records there were.
        following = {"part": F.when(full, F.col("part") + 1).otherwise(F.col("part")), "n": F.when(full, 0).otherwise(F.col("n")),
                     "result": F.when(~full, F.col("result"))}
        found += [output(counted.where(full).withColumns({"first_us": nothing, "last_us": nothing}), "closed"),
                  output(counted.withColumn("_newest", newest).where("_newest").withColumns(following), "part")]
    result = found[0]
    for rows in found[1:]:
        result = result.unionByName(rows)
    return result


def window_rows(finished: DataFrame) -> DataFrame:
    """Results as ``spec_id, key, window_start, window_end, window_index, result``."""
    return finished.select("spec_id", F.when(F.col("keyed"), F.col("key")).alias("key"), F.timestamp_micros("first_us").alias("window_start"),
                           F.timestamp_micros("last_us").alias("window_end"), F.col("part").alias("window_index"), "result")
