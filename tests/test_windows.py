"""Count, time and session windows on hand-made rows, against brute force."""

import random
from collections import Counter

from pyspark.sql import functions as F

from feeds import at, feed
from oracle import spark_rows
from rillet.operators import count_windows as cw
from rillet.operators.ordering import ordered_prefix
from rillet.operators.quality import late_rows
from rillet.operators.time_windows import sessionize, window_sum
from rillet.plans.inputs import parsed_numbers, parsed_pairs
from rillet.sources.feeds import records

S = 1_000_000

# Timed pairs: (seconds, key, n).
TIMED = [(0, "a", 1), (4, "b", 2), (9.999, "a", 3), (10, "a", 4), (20, "a", 5), (30.001, "a", 6), (31, "b", 7)]


def timed_pairs(spark):
    return feed(spark, [f"{k},{n}" for _, k, n in TIMED], times=[t for t, _, _ in TIMED])


def as_seconds(df, *cols):
    """Collect rows as dicts with the timestamp ``cols`` in seconds since the epoch."""
    view = df.select(*[(F.unix_micros(F.col(c)) / S).alias(c) if c in cols else F.col(c) for c in df.columns])
    return [{k: (round(v, 6) if k in cols else v) for k, v in r.asDict().items()} for r in view.collect()]


def test_tumbling_sliding_and_sessions(spark):
    vals = parsed_pairs(records(timed_pairs(spark)))
    tumble = {(r["window_start"], r["window_end"]): r["total"]
              for r in as_seconds(window_sum(vals, "received_at", 10 * S), "window_start", "window_end")}
    assert tumble == {(0, 10): 6, (10, 20): 4, (20, 30): 5, (30, 40): 13}
    slide = {r["window_start"]: r["total"] for r in
             as_seconds(window_sum(vals, "received_at", 30 * S, 10 * S), "window_start", "window_end")}
    assert slide == {-20: 6, -10: 10, 0: 15, 10: 22, 20: 18, 30: 13}
    keyed = {(r["key"], r["window_start"]): r["total"] for r in
             as_seconds(window_sum(vals, "received_at", 10 * S, by=["key"]), "window_start", "window_end")}
    assert keyed == {("a", 0): 4, ("a", 10): 4, ("a", 20): 5, ("a", 30): 6, ("b", 0): 2, ("b", 30): 7}
    sess = {(r["window_start"], r["window_end"]): r["total"] for r in
            as_seconds(sessionize(vals, "received_at", 10 * S), "window_start", "window_end")}
    assert sess == {(0, 30): 15, (30.001, 41): 13}
    ksess = {(r["key"], r["window_start"], r["window_end"]): r["total"] for r in
             as_seconds(sessionize(vals, "received_at", 10 * S, by=["key"]), "window_start", "window_end")}
    assert ksess == {("a", 0, 30): 13, ("a", 30.001, 40.001): 6, ("b", 4, 14): 2, ("b", 31, 41): 7}


def brute_sessions(points, gap):
    out = {}
    for key in {k for _, k, _ in points}:
        pts = sorted((t, n) for t, k, n in points if k == key)
        start, last, total = None, None, 0
        for t, n in pts:
            if last is not None and t - last > gap:
                out[(key, start)] = (last + gap, total)
                start, total = None, 0
            if start is None:
                start = t
            last, total = t, total + n
        out[(key, start)] = (last + gap, total)
    return out


def test_sessions_random_against_brute_force(spark):
    rng = random.Random(7)
    pts = [(rng.randrange(0, 400), rng.choice("aab"), rng.randrange(-5, 50)) for _ in range(300)]
    pts += [(100, "a", 1), (110, "a", 1), (120, "a", 1)]  # exactly one gap apart: one session
    df = spark.createDataFrame([(i, at(t), k, n) for i, (t, k, n) in enumerate(pts)],
                               "seq long, received_at timestamp, key string, n int")
    got = {(r["key"], r["window_start"]): (r["window_end"], r["total"]) for r in
           as_seconds(sessionize(df, "received_at", 10 * S, by=["key"]), "window_start", "window_end")}
    assert got == brute_sessions(pts, 10)


def test_count_windows_fold_order_and_tail(spark):
    vals = [5, 3, 1, 4, 2, 10, 9, 9, -1, 0, 7, 8]
    df = feed(spark, [str(v) for v in vals] + ["bad", " 5"], times=list(range(len(vals))) + [0.5, 0.6])
    nums = parsed_numbers(records(df))
    assigned = cw.assign_count_windows(nums, 5)
    assert sorted((r.window_id, r.pos, r.n) for r in assigned.collect()) == \
        [(i // 5, i % 5, v) for i, v in enumerate(vals[:10])]
    sums = {r.window_id: r.total for r in cw.count_window_sum(assigned).collect()}
    assert sums == {0: 15, 1: 27}
    diff = {r.window_id: r.result for r in cw.count_window_fold(assigned, lambda a, x: a - x, out="result").collect()}
    assert diff == {0: 5 - 3 - 1 - 4 - 2, 1: 10 - 9 - 9 + 1 - 0}
    srt = sorted((r.window_id, r.pos, r.n) for r in cw.count_window_sorted(assigned).collect())
    assert srt == [(0, i, v) for i, v in enumerate([1, 2, 3, 4, 5])] + [(1, i, v) for i, v in enumerate([-1, 0, 9, 9, 10])]


def test_count_window_sum_does_not_wrap(spark):
    df = feed(spark, ["2147483647", "1", "0", "0", "0"])
    sums = cw.count_window_sum(cw.assign_count_windows(parsed_numbers(records(df)), 5)).collect()
    assert [r.total for r in sums] == [2147483648]


def test_ordered_prefix_matches_plain_numbering_with_hot_key_and_ties(spark):
    rng = random.Random(3)
    rows = []
    for seq in range(3000):
        key = "hot" if rng.random() < 0.5 else f"k{rng.randrange(40)}"
        t = rng.randrange(0, 200) if rng.random() < 0.9 else 77  # many ties on one instant
        rows.append((seq, at(t), key, rng.randrange(-100, 100)))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "seq long, received_at timestamp, key string, n int")
    got = {r.seq: (r.pos, r.running_total) for r in
           ordered_prefix(df, ("received_at", "seq"), by=["key"], sum_col="n", buckets=16).collect()}
    want = {}
    for key in {r[2] for r in rows}:
        total = 0
        for i, r in enumerate(sorted((r for r in rows if r[2] == key), key=lambda r: (r[1], r[0]))):
            total += r[3]
            want[r[0]] = (i, total)
    assert got == want
    plain = {r.seq: r.pos for r in ordered_prefix(df, ("received_at", "seq"), buckets=16).collect()}
    assert plain == {r[0]: i for i, r in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}


def test_late_rows_against_brute_force(spark):
    rng = random.Random(11)
    n = 500
    recv = sorted(rng.uniform(0, 300) for _ in range(n))
    sent = [None if rng.random() < 0.05 else t - (rng.uniform(30, 60) if rng.random() < 0.1 else rng.uniform(0, 0.1))
            for t in recv]
    df = records(feed(spark, [""] * n, times=recv, sent=sent, copies=[3, 4]))
    got = {r.seq: r.lateness_us for r in late_rows(df, 10 * S, buckets=8).collect()}
    want, m = {}, None
    for i in range(n):
        if sent[i] is None:
            continue
        s_us = round(sent[i] * S)
        if m is not None and m - s_us > 10 * S:
            want[i] = m - s_us
        m = s_us if m is None else max(m, s_us)
    assert got == want


def test_wide_windows_that_slide_by_little(spark):
    times = [3.5, 3.5, 10, 71, 3600, 3603.4]
    rows = parsed_numbers(records(feed(spark, ["1", "2", "4", "8", "16", "32"], times)))
    found = {(r.s, r.total) for r in window_sum(rows, "received_at", 600 * S, 7 * S).selectExpr("unix_micros(window_start) s", "total").collect()}
    values = list(zip(times, [1, 2, 4, 8, 16, 32]))
    sums = {(7 * S * i, sum(n for t, n in values if 7 * i <= t < 7 * i + 600)) for i in range(-100, 600)}
    assert found == {(start, total) for start, total in sums if total}


def test_sliding_sums_before_1970_with_null_keys_and_times(spark):
    rng = random.Random(12)
    rows = [(rng.choice(["a", "", None]), rng.randint(-400, 400), rng.choice([rng.randint(-9, 9), 2 ** 31 - 1])) for _ in range(300)]
    rows += rows[:20] + [("a", None, 5)]
    df = spark.createDataFrame(rows, "key string, s long, n int").select("key", F.timestamp_seconds("s").alias("at"), "n")
    for size, slide in ((30, 10), (25, 10), (7, 3)):
        want = Counter()
        for key, at, n in rows:
            for start in () if at is None else range(at // slide * slide, at - size, -slide):
                want[key, start * S, (start + size) * S] += n
        found = spark_rows(window_sum(df, "at", size * S, slide * S, by=["key"]))
        assert found == Counter((*window, total) for window, total in want.items())
