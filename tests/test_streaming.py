"""Streaming jobs: a replay in several files equals the batch result, restarts
from the checkpoint neither lose nor repeat rows, and bad lines fail the job."""

import os

import pytest
from pyspark.sql import functions as F

from feeds import LIVE, feed, write_feed_files
from oracle import spark_rows
from rillet.operators import count_windows as cw
from rillet.operators.time_windows import sessionize, window_sum
from rillet.plans.inputs import parsed_numbers, parsed_pairs
from rillet.sources.feeds import records
from rillet.streaming import jobs
from rillet.operators import text

S = 1_000_000

NUMBERS = [5, 3, 1, 4, 2, 10, 9, 9, -1, 0, 7, 8, 2147483647, 1, 0, 0, 0, 6, 6]
NUM_TIMES = [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 25, 26, 27, 38, 39, 39, 40, 60, 70.5]
PAIRS = ["a,1", "b,2", "a,3", "a,4", "a,5", "a,6", "b,7", " a,8", "A,9", ",10", "a,11,z"]
PAIR_TIMES = [0, 4, 9.999, 10, 20, 30.001, 31, 32, 33, 34, 50]
TEXT = ["a b a", "B a", "", "   ", "a  b ", "x\ty\r", "straße ﬁ", "a"]


def result_of(job, *args, **options):
    return spark_rows(job(*args, **options))


def test_count_windows_stream_equals_batch_with_restart(spark, tmp_dir):
    df = feed(spark, [str(v) for v in NUMBERS], times=NUM_TIMES, copies=[2, 11], base=LIVE)
    src, work = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "work")
    files = write_feed_files(spark, df, src, [(0, 3), (3, 9)])
    first = result_of(jobs.count_window_job, spark, src, work, 5, "sum", max_files=1)
    assert first == {(0, 15): 1}
    write_feed_files(spark, df, src, [(0, 3), (3, 9), (9, 21)])  # more input arrives; restart
    rows = result_of(jobs.count_window_job, spark, src, work, 5, "sum", max_files=1)
    want = spark_rows(cw.count_window_sum(cw.assign_count_windows(parsed_numbers(records(df)), 5)))
    assert rows == want
    assert len(files) == 2
    sorted_rows = result_of(jobs.count_window_job, spark, src, os.path.join(tmp_dir, "w2"), 5, "sort", max_files=1)
    assert sorted_rows == spark_rows(cw.count_window_sorted(cw.assign_count_windows(parsed_numbers(records(df)), 5)))


def test_time_window_jobs_equal_batch(spark, tmp_dir):
    df = feed(spark, [str(v) for v in NUMBERS], times=NUM_TIMES, copies=[4], base=LIVE)
    src = os.path.join(tmp_dir, "src")
    write_feed_files(spark, df, src, [(0, 5), (5, 12), (12, 20)])
    nums = parsed_numbers(records(df))
    got = result_of(jobs.window_sum_job, spark, src, os.path.join(tmp_dir, "t"), 10 * S, max_files=1)
    assert got == spark_rows(window_sum(nums, "received_at", 10 * S))
    got = result_of(jobs.window_sum_job, spark, src, os.path.join(tmp_dir, "s"), 30 * S, 10 * S, max_files=1)
    assert got == spark_rows(window_sum(nums, "received_at", 30 * S, 10 * S))
    got = result_of(jobs.session_sum_job, spark, src, os.path.join(tmp_dir, "g"), 10 * S, max_files=1)
    assert got == spark_rows(sessionize(nums, "received_at", 10 * S))


def test_keyed_jobs_equal_batch(spark, tmp_dir):
    df = feed(spark, PAIRS, times=PAIR_TIMES, copies=[1, 6], base=LIVE)
    src = os.path.join(tmp_dir, "src")
    write_feed_files(spark, df, src, [(0, 3), (3, 7), (7, 13)])
    prs = parsed_pairs(records(df))
    got = result_of(jobs.window_sum_job, spark, src, os.path.join(tmp_dir, "t"), 10 * S, keyed=True, max_files=1)
    assert got == spark_rows(window_sum(prs, "received_at", 10 * S, by=["key"]))
    got = result_of(jobs.session_sum_job, spark, src, os.path.join(tmp_dir, "g"), 10 * S, keyed=True, max_files=1)
    assert got == spark_rows(sessionize(prs, "received_at", 10 * S, by=["key"]))


def test_bad_line_fails_job_naming_seq(spark, tmp_dir):
    df = feed(spark, ["1", "2", " 3", "4"], base=LIVE)
    src = os.path.join(tmp_dir, "src")
    write_feed_files(spark, df, src, [(0, 4)])
    with pytest.raises(Exception, match="seq 2"):
        result_of(jobs.count_window_job, spark, src, os.path.join(tmp_dir, "w"), 2, "sum")
    with pytest.raises(Exception, match="seq 2"):
        result_of(jobs.checked_echo_job, spark, src, os.path.join(tmp_dir, "e"))
    with pytest.raises(Exception, match="seq 2"):
        result_of(jobs.window_sum_job, spark, src, os.path.join(tmp_dir, "t"), 10 * S)


def test_word_count_job_running_counts_across_batches(spark, tmp_dir):
    df = feed(spark, TEXT, copies=[0], base=LIVE)
    src = os.path.join(tmp_dir, "src")
    write_feed_files(spark, df, src, [(0, 1), (1, 4), (4, 9)])
    rows = result_of(jobs.word_count_job, spark, src, os.path.join(tmp_dir, "w"), max_files=1)
    occ = sorted((r.seq, r.pos, r.word) for r in text.split_words(records(df)).collect())
    seen, want = {}, set()
    for seq, pos, word in occ:
        seen[word] = seen.get(word, 0) + 1
        want.add((seq, pos, word, seen[word]))
    assert set(rows) == want and sum(rows.values()) == len(want)
    totals = result_of(jobs.word_totals_merge, spark, src, os.path.join(tmp_dir, "tbl"), os.path.join(tmp_dir, "m"),
                      max_files=1)
    assert totals == spark_rows(text.word_count(records(df)))


def test_text_sink_round_trip_and_relay(spark, tmp_dir):
    df = feed(spark, TEXT + ["trailing  ", "\t"], copies=[2], base=LIVE)
    src = os.path.join(tmp_dir, "src")
    write_feed_files(spark, df, src, [(0, 4), (4, 11)])
    lines = result_of(jobs.text_file_sink, spark, src, os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "w"),
                     max_files=1)
    assert lines == spark_rows(records(df).select("line"))
    msgs = result_of(jobs.kafka_relay_job, spark, src, os.path.join(tmp_dir, "k"), "lines-relay", max_files=1)
    want = {(r.seq, "lines-relay", None, r.line.encode("utf-8")) for r in records(df).collect()}
    assert set(msgs) == want and sum(msgs.values()) == len(want)


def test_fan_out_reads_once_and_skips_disabled(spark, tmp_dir):
    df = feed(spark, ["a", "", "中"], base=LIVE)
    src = os.path.join(tmp_dir, "src")
    write_feed_files(spark, df, src, [(0, 3)])
    targets = spark.createDataFrame(
        [(1, "c", "console", None, None, None, True, None), (2, "k1", "kafka", "t", "h:1", None, True, None),
         (3, "k2", "kafka", "t", "h:2", None, True, "acks=1"), (4, "f", "text", None, None, "/arch", True, None),
         (5, "off", "text", None, None, "/off", False, None)],
        "target_id long, name string, kind string, topic string, brokers string, path string, enabled boolean, "
        "options string")
    rows = result_of(jobs.fan_out_delivery, spark, src, targets, os.path.join(tmp_dir, "w"),
                    path_root=os.path.join(tmp_dir, "t"), connect=False)
    assert rows == {(t, s, line): 1 for t in (1, 2, 3, 4) for s, line in enumerate(["a", "", "中"])}
    assert os.path.isdir(os.path.join(tmp_dir, "t", "arch")) and not os.path.exists(os.path.join(tmp_dir, "t", "off"))
