"""Windows of many settings combined in arrival order, against a plain walk over all records."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feeds import LIVE, feed, write_feed_files
from oracle import spark_rows
from rillet.plans.specs import feed_sums, window_sums_by_spec
from rillet.streaming.jobs import window_reduce_job

S = 1_000_000
LIVE_US = int(LIVE.timestamp()) * S
NAMES = ("spec_id", "kind", "keyed", "size_us", "slide_us", "gap_us", "count_size", "feed")
SETTINGS = [
    (1, "count", False, None, None, None, 5, "number_feed"), (2, "count", True, None, None, None, 3, "pair_feed"),
    (3, "tumbling", False, 10 * S, None, None, None, "number_feed"), (4, "tumbling", False, 20 * S, None, None, None, "pair_feed"),
    (5, "sliding", True, 30 * S, 10 * S, None, None, "pair_feed"), (6, "sliding", False, 40 * S, 5 * S, None, None, "number_feed"),
    (7, "sliding", True, 25 * S, 10 * S, None, None, "pair_feed"), (8, "session", False, None, None, 5 * S, None, "number_feed"),
    (9, "session", True, None, None, 12 * S, None, "pair_feed"), (10, "sliding", False, 5 * S, 20 * S, None, None, "number_feed"),
]
FUNCTIONS = {"latest": (lambda a, b: b, lambda a, b: b), "largest": (F.greatest, max)}


def walked(numbers, pairs, g, settings=SETTINGS):
    """``numbers`` and ``pairs`` are ``(us, key, n)`` in arrival order."""
    found = Counter()
    for spec_id, kind, keyed, size, slide, gap, count, name in settings:
        groups = {}
        for us, key, n in numbers if name == "number_feed" else pairs:
            groups.setdefault(key if keyed else None, []).append((us, n))
        for key, rows in groups.items():
            windows = []
            if kind == "count":
                windows = [((None, None, i // count), rows[i:i + count]) for i in range(0, len(rows) - count + 1, count)]
            elif kind == "session":
                starts = [i for i in range(len(rows)) if i == 0 or rows[i][0] - rows[i - 1][0] > gap]
                for i, j in zip(starts, [*starts[1:], len(rows)]):
                    windows.append(((rows[i][0], rows[j - 1][0] + gap, None), rows[i:j]))
            else:
                slide = slide or size
                first, last = (rows[0][0] - size) // slide * slide, rows[-1][0]
                for start in range(first, last + 1, slide):
                    windows.append(((start, start + size, None), [row for row in rows if start <= row[0] < start + size]))
            for bounds, inside in windows:
                if inside:
                    result = inside[0][1]
                    for _, n in inside[1:]:
                        result = g(result, n)
                    found[(spec_id, key, *bounds, result)] += 1
    return found


SCHEMA = "spec_id long, kind string, keyed boolean, size_us long, slide_us long, gap_us long, count_size int, feed string"


@pytest.mark.parametrize("source, name, delay_us", [("pair_feed", "latest", None), ("number_feed", "largest", None), ("pair_feed", "largest", 7 * S)])
def test_every_setting_with_a_restart_in_mid_window(spark, tmp_dir, source, name, delay_us):
    rng = random.Random(4)
    times, at = [], 3.0
    for _ in range(60):
        at += rng.choice([0, 0.4, 1, 3, 5, 12.5])
        times.append(at)
    values, keys = [rng.randint(-9, 99) for _ in times], [rng.choice(["a", "b", ""]) for _ in times]
    lines = [f"{k},{n}" if source == "pair_feed" else str(n) for k, n in zip(keys, values)]
    records = [(LIVE_US + round(t * S), k, n) for t, k, n in zip(times, keys, values)]
    df, settings, (on_spark, plain) = feed(spark, lines, times, copies=[40, 50], base=LIVE), spark.createDataFrame(SETTINGS, SCHEMA), FUNCTIONS[name]
    for splits in ([(0, 23)], [(0, 23), (23, 37), (37, 62)]):
        write_feed_files(spark, df, f"{tmp_dir}/in", splits)
        found = spark_rows(window_reduce_job(spark, f"{tmp_dir}/in", f"{tmp_dir}/work", settings, on_spark, source, max_files=1, delay_us=delay_us))
        if delay_us is None:
            seen = records[:23] if len(splits) == 1 else records
        else:  # records of the last seconds are not settled yet
            newest = records[22 if len(splits) == 1 else -1][0]
            seen = [r for r in records if r[0] <= newest - delay_us]
        none = []
        assert found == walked(none if source == "pair_feed" else seen, seen if source == "pair_feed" else none, plain)


def test_an_invalid_line_is_named(spark, tmp_dir):
    write_feed_files(spark, feed(spark, ["1", "x", "2", "y"], base=LIVE), f"{tmp_dir}/in", [(0, 4)])
    with pytest.raises(Exception, match="invalid line at seq 1"):
        window_reduce_job(spark, f"{tmp_dir}/in", f"{tmp_dir}/work", spark.createDataFrame(SETTINGS, SCHEMA), lambda a, b: b)


def test_sums_of_all_settings_share_one_reading_of_the_feeds(spark, tmp_dir):
    rng = random.Random(9)
    times = sorted(round(rng.uniform(0, 400), 1) for _ in range(150)) + [400, 410, 420.5, 433]
    values, keys = [rng.randint(-2 ** 31, 2 ** 31 - 1) for _ in times], [rng.choice(["a", "b", ""]) for _ in times]
    settings = [s for s in SETTINGS if s[0] != 10] + [(11, "count", False, None, None, None, 20, "number_feed"), (12, "count", True, None, None, None, 2, "pair_feed")]
    feed(spark, [*map(str, values), "x"], [*times, 9.0], copies=[4, 7], base=LIVE).write.parquet(f"{tmp_dir}/number_feed.parquet")
    feed(spark, [*(f"{k},{n}" for k, n in zip(keys, values)), "a"], [*times, 9.0], copies=[4], base=LIVE).write.parquet(f"{tmp_dir}/pair_feed.parquet")
    spark.createDataFrame(settings, SCHEMA).write.parquet(f"{tmp_dir}/window_specs.parquet")
    found = window_sums_by_spec(spark, tmp_dir)
    records = [(LIVE_US + round(t * S), k, n) for t, k, n in zip(times, keys, values)]
    assert spark_rows(found) == walked(records, records, lambda a, b: a + b, settings)
    assert found.inputFiles() and not any("_feed.parquet" in path for path in found.inputFiles())


def test_settings_take_stored_sums_that_fit_as_they_are(spark):
    values = spark.createDataFrame([("a", 3, 1), ("a", 14, 2), (None, 5, 4), (None, 6, 4)], "key string, s long, n int").select(
        "key", F.timestamp_seconds("s").alias("received_at"), "n")
    names = dict.fromkeys(NAMES)
    tumbling, sliding = feed_sums(values, [names | {"spec_id": 1, "kind": "tumbling", "keyed": True, "size_us": 10 * S},
                                           names | {"spec_id": 2, "kind": "sliding", "keyed": True, "size_us": 20 * S, "slide_us": 10 * S}])
    assert spark_rows(tumbling) == Counter({(1, "a", 0, 10 * S, None, 1): 1, (1, "a", 10 * S, 20 * S, None, 2): 1, (1, None, 0, 10 * S, None, 8): 1})
    assert spark_rows(sliding) == Counter({(2, "a", -10 * S, 10 * S, None, 1): 1, (2, "a", 0, 20 * S, None, 3): 1, (2, "a", 10 * S, 30 * S, None, 2): 1,
                                           (2, None, -10 * S, 10 * S, None, 8): 1, (2, None, 0, 20 * S, None, 8): 1})
    shuffles = [df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") for df in (tumbling, sliding)]
    assert shuffles == [0, 1]
