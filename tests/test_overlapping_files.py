"""Files of several receivers overlap in time: a stream over them must lose no record."""

import os
import subprocess
import sys
import threading
import time

import pytest
from pyspark.sql import functions as F

from feeds import LIVE, feed, write_feed_files
from oracle import spark_rows
from rillet.operators import count_windows as cw
from rillet.operators.time_windows import sessionize, window_sum
from rillet.plans.inputs import parsed_numbers
from rillet.sources.feeds import read_feed, records
from rillet.streaming import jobs
from rillet.streaming.ordered import OrderedWork, emitted_rows
from rillet.streaming.runner import written_batches

S = 1_000_000


@pytest.fixture()
def overlapping(spark, tmp_dir):
    """A made-up feed over two hours in four files, each of which spans all of it."""
    df = feed(spark, [str(i % 7) for i in range(80)], times=[90.0 * i for i in range(80)], copies=[3, 50], base=LIVE)
    folder = os.path.join(tmp_dir, "src")
    os.makedirs(folder)
    for part in range(4):
        one = os.path.join(tmp_dir, f"file-{part}")
        (path,) = write_feed_files(spark, df.where(F.col("seq") % 4 == part), one, [(0, 100)])
        os.link(path, os.path.join(folder, f"receiver-{part}.parquet"))
    return df, folder


def test_no_record_is_lost(spark, overlapping, tmp_dir):
    df, folder = overlapping
    upper = jobs.upper_case_job(spark, folder, os.path.join(tmp_dir, "u"), max_files=1)
    sums = jobs.window_sum_job(spark, folder, os.path.join(tmp_dir, "w"), 600 * S, max_files=1)
    assert upper.count() == 80
    assert spark_rows(sums) == spark_rows(window_sum(parsed_numbers(records(df)), "received_at", 600 * S))


def test_ordered_jobs_equal_batch_results(spark, overlapping, tmp_dir):
    df, folder = overlapping
    numbers = parsed_numbers(records(df))
    windows = jobs.count_window_job(spark, folder, os.path.join(tmp_dir, "c"), 5, "sort", max_files=1)
    assert spark_rows(windows) == spark_rows(cw.count_window_sorted(cw.assign_count_windows(numbers, 5)))
    sessions = jobs.session_sum_job(spark, folder, os.path.join(tmp_dir, "s"), 100 * S, max_files=1)
    assert spark_rows(sessions) == spark_rows(sessionize(numbers, "received_at", 100 * S))
    counts = jobs.word_count_job(spark, folder, os.path.join(tmp_dir, "n"), max_files=1)
    seen, want = {}, []
    for i in range(80):
        seen[str(i % 7)] = seen.get(str(i % 7), 0) + 1
        want.append((i, 0, str(i % 7), seen[str(i % 7)]))
    assert sorted(tuple(row) for row in counts.collect()) == want


def test_totals_go_on_after_a_restart_with_other_partitions(spark, tmp_dir):
    df = feed(spark, ["a,1", "b,2", "a,3", "bad", "a,4", "b,5"], base=LIVE)
    folder, work = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "w")
    write_feed_files(spark, df, folder, [(0, 3)])
    jobs.pair_running_sum_job(spark, folder, work)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    write_feed_files(spark, df, folder, [(0, 3), (3, 6)])
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        found = jobs.pair_running_sum_job(spark, folder, work)
        assert sorted(tuple(row) for row in found.collect()) == [
            (0, "a", 1, 1), (1, "b", 2, 2), (2, "a", 3, 4), (4, "a", 4, 8), (5, "b", 5, 7)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_open_session_grows_after_a_restart(spark, tmp_dir):
    df = feed(spark, ["1", "2", "3", "4"], times=[0, 5, 12, 40], base=LIVE)
    folder, work = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "w")
    write_feed_files(spark, df, folder, [(0, 2)])
    assert [row.total for row in jobs.session_sum_job(spark, folder, work).collect()] == [3]
    write_feed_files(spark, df, folder, [(0, 2), (2, 4)])
    assert sorted(row.total for row in jobs.session_sum_job(spark, folder, work).collect()) == [4, 6]


def test_record_before_settled_ones_fails_the_job(spark, tmp_dir):
    df = feed(spark, ["1", "2", "3"], times=[10, 20, 15], base=LIVE)
    folder, work = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "w")
    write_feed_files(spark, df, folder, [(0, 2)])
    jobs.count_window_job(spark, folder, work, 2)
    write_feed_files(spark, df, folder, [(0, 2), (2, 3)])
    with pytest.raises(ValueError, match="seq 2 arrived after"):
        jobs.count_window_job(spark, folder, work, 2)


def test_running_job_picks_up_new_files_until_stopped(spark, tmp_dir):
    """The first 20 s are settled once a record 30 s later is there; the rest stays held back."""
    df = feed(spark, ["1", "2", "3", "4", "5"], times=[0, 20, 10, 21, 50], base=LIVE)
    folder, work = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "w")
    write_feed_files(spark, df, folder, [(0, 2)])
    job = threading.Thread(target=jobs.count_window_job, args=(spark, folder, work, 3),
                           kwargs={"follow": "1 second", "delay_us": 30 * S})
    job.start()
    windows = OrderedWork("window_id long, total long", "n int", None, None)
    deadline = time.time() + 90
    added = False
    while time.time() < deadline and not emitted_rows(spark, work, windows).count():
        if not added and written_batches(spark, f"{work}/marks"):
            write_feed_files(spark, df, folder, [(0, 2), (2, 5)])
            added = True
        time.sleep(0.5)
    assert job.is_alive()
    for query in spark.streams.active:
        query.stop()
    job.join(60)
    assert not job.is_alive()
    assert [tuple(row) for row in emitted_rows(spark, work, windows).collect()] == [(0, 6)]
    rest = jobs.count_window_job(spark, folder, work, 1 + 2)
    assert rest.count() == 1


def test_command_line_prints_every_result(spark, tmp_dir):
    df = feed(spark, ["a b a", "b"], copies=[0], base=LIVE)
    folder = os.path.join(tmp_dir, "src")
    write_feed_files(spark, df, folder, [(0, 3)])
    run = subprocess.run([sys.executable, "-m", "rillet.cli", "--master", "local[2]", "word-count", "--source", folder,
                          "--work", os.path.join(tmp_dir, "w")], stdout=subprocess.PIPE, stderr=subprocess.STDOUT,
                         text=True, timeout=300, cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    assert run.returncode == 0, run.stdout
    assert sorted(line for line in run.stdout.splitlines() if line.startswith("(")) == ["(a,1)", "(a,2)", "(b,1)", "(b,2)"]


def test_late_row_counts_while_its_window_is_open(spark, tmp_dir):
    """22 s arrives when the watermark is at 25 s: window [20, 30) is open, [0, 10) is closed."""
    sent = [1.0, 35.0, 36.0, 22.0, 2.0]
    df = feed(spark, ["k,1"] * 5, times=[1, 35, 36, 37, 38], sent=sent, base=LIVE)
    folder = os.path.join(tmp_dir, "late")
    write_feed_files(spark, df, folder, [(0, 2), (2, 3), (3, 5)])
    found = jobs.watermarked_event_window_sum(spark, folder, os.path.join(tmp_dir, "e"), max_files=1).collect()
    assert sorted((r.window_start.second, r.total) for r in found) == [(0, 1), (20, 1), (30, 2)]


def test_empty_feed_has_no_windows(spark):
    empty = feed(spark, ["1"]).limit(0)
    assert cw.count_window_sum(cw.assign_count_windows(parsed_numbers(records(empty)), 5)).count() == 0


def test_full_windows_only(spark, tmp_dir):
    df = feed(spark, ["1"] * 5, base=LIVE)
    folder = os.path.join(tmp_dir, "five")
    write_feed_files(spark, df, folder, [(0, 5)])
    assert spark_rows(jobs.count_window_job(spark, folder, os.path.join(tmp_dir, "c"), 5, "sum")) == {(0, 5): 1}


@pytest.mark.parametrize("change", [lambda df: df.withColumnRenamed("seq", "number"), lambda df: df.withColumn("line", F.lit(1))])
def test_mismatched_file_is_refused(spark, tmp_dir, change):
    change(feed(spark, ["1"])).write.parquet(os.path.join(tmp_dir, "text_feed.parquet"))
    with pytest.raises(ValueError, match="feed columns"):
        read_feed(spark, tmp_dir, "text_feed")


def test_stream_refuses_a_file_without_a_feed_column(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "src")
    feed(spark, ["1", "2"], base=LIVE).withColumnRenamed("seq", "number").write.parquet(folder)
    with pytest.raises(Exception, match="without feed column seq"):
        jobs.upper_case_job(spark, folder, os.path.join(tmp_dir, "w"))
