"""Approximate summaries checked against exact answers and their stated bounds."""

import random

from pyspark.sql import functions as F

from rillet.functions.parsing import words
from rillet.plans import number_queries as nq
from rillet.plans import pair_queries as pq
from rillet.plans import text_queries as tq
from rillet.plans.inputs import numbers, pairs, text_records


def test_heavy_hitter_words_and_keys_at_sf001(spark, sf001):
    occ = text_records(spark, sf001).select(F.explode(words(F.col("line"))).alias("word"))
    exact = {r.word: r["count"] for r in occ.groupBy("word").count().collect()}
    n = sum(exact.values())
    got = {r.word: r.est_count for r in tq.heavy_hitter_words(spark, sf001).collect()}
    for w, c in exact.items():
        assert (c > 0.001 * n) <= (w in got)
        assert not (c < 0.0005 * n and w in got)
    assert all(exact[w] - 0.0005 * n <= e <= exact[w] for w, e in got.items())
    keys = {r.key: r["count"] for r in pairs(spark, sf001).groupBy("key").count().collect()}
    nk = sum(keys.values())
    hot = {r.key: r.est_count for r in pq.heavy_hitter_keys(spark, sf001).collect()}
    assert {k for k, c in keys.items() if c > 0.01 * nk} <= set(hot)
    assert all(keys[k] - 0.001 * nk <= e <= keys[k] and keys[k] >= 0.009 * nk for k, e in hot.items())


def test_approx_distinct_words_within_two_percent(spark, sf001):
    exact = tq.word_count(spark, sf001).count()
    est = tq.approx_distinct_words(spark, sf001).first()["distinct_words"]
    assert abs(est - exact) <= 0.02 * exact


def test_distinct_keys_per_window_within_five_percent(spark, sf001):
    from rillet.operators.time_windows import window_aggregate
    exact = {r.window_start: r.k for r in window_aggregate(
        pairs(spark, sf001), "received_at", 30_000_000, 10_000_000,
        aggs=[F.countDistinct("key").alias("k")]).collect()}
    est = {r.window_start: r.distinct_keys for r in pq.approx_distinct_keys_per_window(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[w] - exact[w]) <= 0.05 * exact[w] for w in exact)


def test_window_quantiles_rank_bounds(spark, sf001):
    vals = {}
    for r in numbers(spark, sf001).select(F.window("received_at", "10 seconds").start.alias("w"), "n").collect():
        vals.setdefault(r.w, []).append(r.n)
    for r in nq.approx_window_quantiles(spark, sf001).collect():
        v = vals[r.window_start]
        c = len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in v
            assert sum(x < got for x in v) <= (q + 0.01) * c
            assert sum(x <= got for x in v) >= (q - 0.01) * c
