"""The log of session changes against sessions worked out anew for every interval, on made-up late lines."""

import random
from collections import Counter

from feeds import LIVE, feed, write_feed_files
from oracle import spark_rows
from rillet.operators.session_changes import add_slots
from rillet.streaming.jobs import session_changes_job

S = 1_000_000
LIVE_US = int(LIVE.timestamp()) * S


def sessions(records, gap):
    """Sessions of ``(key, sent, n)`` as ``key, first, end, total``."""
    found = []
    for key, sent, n in sorted(records):
        if found and found[-1][0] == key and sent - found[-1][2] <= gap:
            found[-1] = (key, found[-1][1], sent, found[-1][3] + n)
        else:
            found.append((key, sent, sent, n))
    return {(key, first, last + gap, total) for key, first, last, total in found}


def changes(rows, gap, interval):
    """``rows`` are ``(received, key, sent, n)``."""
    log, before = Counter(), set()
    first, last = min(r[0] for r in rows) // interval, max(r[0] for r in rows) // interval
    for at in range((first + 1) * interval, (last + 2) * interval, interval):
        now = sessions([r[1:] for r in rows if r[0] < at and r[2] is not None], gap)
        log.update({(at, "add", *s) for s in now - before} | {(at, "withdraw", *s) for s in before - now})
        before = now
    return log


def test_changes_equal_new_sessions_for_every_interval(spark, tmp_dir):
    rng = random.Random(5)
    times = sorted(rng.choice([0, 0.5]) + rng.randint(0, 200) for _ in range(80))
    sent = [None if rng.random() < 0.1 else t - rng.choice([0, 0, 0.01, 30, 90]) for t in times]
    keys, values = [rng.choice(["a", "b", ""]) for _ in times], [rng.randint(-2, 5) for _ in times]
    df = feed(spark, [f"{k},{n}" for k, n in zip(keys, values)], times, sent, base=LIVE)
    rows = [(LIVE_US + round(t * S), k, None if s is None else LIVE_US + round(s * S), n) for t, k, s, n in zip(times, keys, sent, values)]
    for splits in ([(0, 33)], [(0, 33), (33, 50), (50, 80)]):  # the second run goes on in the middle of an interval
        write_feed_files(spark, df, f"{tmp_dir}/in", splits)
        found = session_changes_job(spark, f"{tmp_dir}/in", f"{tmp_dir}/work", 10 * S, 30 * S)
        assert spark_rows(found) == changes(rows[:splits[-1][1]], 10 * S, 30 * S)


def test_late_slots_join_sessions():
    held = [(0, 5, 1), (20, 25, 2), (50, 50, 3)]
    assert add_slots(held, [(12, 13, 4)], 10) == ({(0, 5, 1), (20, 25, 2)}, {(0, 25, 7)})
    assert add_slots(held, [(60, 61, 1), (10, 10, 0)], 10) == ({(50, 50, 3)}, {(50, 61, 4)})
    assert held == [(0, 25, 7), (50, 61, 4)]
