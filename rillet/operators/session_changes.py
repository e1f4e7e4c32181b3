"""Event-time sessions as a log of changes, right for any order of arrival.

A record that comes late can lengthen a session or join two of them.  At the end
of each interval of arrival time, the sessions that no longer hold are withdrawn
and those that now hold are added; applying all changes gives the sessions of
all records.

Records are first summed up per key, interval and gap-wide slot of event time.
A slot never spans two sessions, so a key needs a few rows per interval, however
many records it has.  One task then takes a key's rows through the intervals.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.session import ship_package

#: ``state`` is ``final`` or ``so far`` for changes (``change`` says which), ``session`` for sessions that hold after
#: the last finished interval, ``waiting`` for slots of the unfinished one.  Times are epoch microseconds.
CHANGES_DDL = "state string, published_us long, change string, key string, first_us long, last_us long, total long"
Session = tuple[int, int, int]


def add_slots(sessions: list[Session], slots: Iterable[Session], gap_us: int) -> tuple[set[Session], set[Session]]:
    """Add ``(first, last, total)`` of new records to the ordered ``sessions``; returns those withdrawn and those added."""
    withdrawn, added = set(), set()
    for first, last, total in slots:
        at = bisect_left(sessions, (first,))
        if at and sessions[at - 1][1] + gap_us >= first:
            at -= 1
        end = at
        while end < len(sessions) and sessions[end][0] <= last + gap_us:
            old = sessions[end]
            first, last, total = min(first, old[0]), max(last, old[1]), total + old[2]
            if old in added:
                added.remove(old)
            else:
                withdrawn.add(old)
            end += 1
        del sessions[at:end]
        insort(sessions, (first, last, total))
        added.add((first, last, total))
    return withdrawn - added, added - withdrawn


def change_sessions(records: DataFrame, gap_us: int, interval_us: int, kept: DataFrame | None = None, now_us: int | None = None) -> DataFrame:
    """Changes that new ``records`` (``received_at, sent_at, key, n``) cause, and what the next call needs (``CHANGES_DDL``).

    ``kept`` are the rows of the previous call that are not ``final``.  Intervals
    that end by ``now_us`` are final, all of them without it.  Each record must come
    in a call after, or together with, all that arrived before it.
    """
    ship_package(records.sparkSession)
    slot = F.expr(f"(unix_micros(sent_at) - pmod(unix_micros(sent_at), {int(gap_us)}L)) div {int(gap_us)}L")
    published = F.expr(f"unix_micros(received_at) - pmod(unix_micros(received_at), {int(interval_us)}L) + {int(interval_us)}L")
    sent = F.unix_micros("sent_at")
    slots = (records.where(F.col("sent_at").isNotNull()).groupBy("key", published.alias("published_us"), slot.alias("slot"))
                    .agg(F.min(sent).alias("first_us"), F.max(sent).alias("last_us"), F.sum(F.col("n").cast("long")).alias("total"))
                    .select(F.lit("waiting").alias("state"), "published_us", F.lit(None).cast("string").alias("change"), "key", "first_us", "last_us", "total"))
    rows = slots if kept is None else slots.unionByName(kept.where("state in ('session', 'waiting')"))
    names = ["state", "published_us", "change", "key", "first_us", "last_us", "total"]

    def follow(table: pd.DataFrame) -> pd.DataFrame:
        key, out = table["key"].iloc[0], []
        held = table[table["state"] == "session"]
        sessions = sorted(zip(held["first_us"].tolist(), held["last_us"].tolist(), held["total"].tolist()))
        new, settled = table[table["state"] == "waiting"], None
        for at, group in new.groupby("published_us", sort=True):
            is_final = now_us is None or at <= now_us
            slots_now = list(zip(group["first_us"].tolist(), group["last_us"].tolist(), group["total"].tolist()))
            if not is_final:
                settled = list(sessions) if settled is None else settled
                out += [("waiting", at, None, key, *s) for s in slots_now]
            for change, changed in zip(("withdraw", "add"), add_slots(sessions, slots_now, gap_us)):
                out += [("final" if is_final else "so far", at, change, key, *s) for s in sorted(changed)]
        out += [("session", None, None, key, *s) for s in (sessions if settled is None else settled)]
        return pd.DataFrame(out, columns=names).astype({"published_us": "Int64"})

    return rows.groupBy("key").applyInPandas(follow, CHANGES_DDL)


def change_rows(changes: DataFrame, gap_us: int) -> DataFrame:
    """Changes as ``published_at, change, key, window_start, window_end, total``."""
    return changes.select(F.timestamp_micros("published_us").alias("published_at"), "change", "key", F.timestamp_micros("first_us").alias("window_start"),
                          F.timestamp_micros(F.col("last_us") + int(gap_us)).alias("window_end"), "total")
