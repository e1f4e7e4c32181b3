"""Streaming jobs run as bounded replays of the stored feeds.

Each function reads a feed file as a stream, runs the job to the end of the
available input in a fresh folder under the session's checkpoint root, and
returns the job's result as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.session import scratch_path
from rillet.sources.feeds import read_table, table_path
from rillet.streaming import jobs

SECOND_US = 1_000_000


def _src(data_dir: str, feed: str) -> str:
    return table_path(data_dir, feed)


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``seq, pos, word, count``: each word's running count after every occurrence."""
    return jobs.word_count_job(spark, _src(data_dir, "text_feed"), scratch_path(spark, "word-count-job"))


def word_count_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """``batch_id, word, count``: new totals of the words each micro-batch changed."""
    return jobs.word_count_update_stream(spark, _src(data_dir, "text_feed"), scratch_path(spark, "word-updates"))


def word_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, count``: the persistent word-total table after merging every batch."""
    work = scratch_path(spark, "word-totals")
    return jobs.word_totals_merge(spark, _src(data_dir, "text_feed"), f"{work}/table", work)


def upper_case_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``seq, line``: every prose line upper-cased."""
    return jobs.upper_case_job(spark, _src(data_dir, "text_feed"), scratch_path(spark, "upper-case"))


def kafka_relay_job(spark: SparkSession, data_dir: str, topic: str = "lines-relay",
                    brokers: str | None = None) -> DataFrame:
    """``seq, topic, key, value``: every line as a keyless message to one topic."""
    return jobs.kafka_relay_job(spark, _src(data_dir, "text_feed"), scratch_path(spark, "relay"), topic, brokers)


def text_file_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line``: the lines written to a text folder, read back."""
    work = scratch_path(spark, "text-sink")
    return jobs.text_file_sink(spark, _src(data_dir, "text_feed"), f"{work}/files", work)


def fan_out_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """``target_id, seq, line``: what every enabled target received (topics not contacted)."""
    work = scratch_path(spark, "fan-out")
    return jobs.fan_out_delivery(spark, _src(data_dir, "text_feed"), read_table(spark, data_dir, "sink_targets"),
                                 work, path_root=f"{work}/targets", connect=False)


def checked_echo_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``seq, line``: integer lines echoed; fails when any line is not an integer."""
    return jobs.checked_echo_job(spark, _src(data_dir, "number_feed"), scratch_path(spark, "checked-echo"))


def count_window_sum_job(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """``window_id, total`` per full count window of the clean number feed; fails on an invalid line."""
    return jobs.count_window_job(spark, _src(data_dir, "clean_number_feed"), scratch_path(spark, "cw-sum"), size, "sum")


def count_window_reduce_job(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """``window_id, total`` (fold with addition) per full count window; fails on an invalid line."""
    return jobs.count_window_job(spark, _src(data_dir, "number_feed"), scratch_path(spark, "cw-reduce"), size,
                                 "reduce")


def count_window_sort_job(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """``window_id, pos, n`` sorted per full count window; fails on an invalid line."""
    return jobs.count_window_job(spark, _src(data_dir, "number_feed"), scratch_path(spark, "cw-sort"), size, "sort")


def tumbling_sum_job(spark: SparkSession, data_dir: str, size_us: int = 10 * SECOND_US) -> DataFrame:
    """``window_start, window_end, total``; fails on an invalid line."""
    return jobs.window_sum_job(spark, _src(data_dir, "number_feed"), scratch_path(spark, "tumbling"), size_us)


def tumbling_keyed_reduce_job(spark: SparkSession, data_dir: str, size_us: int = 10 * SECOND_US) -> DataFrame:
    """``key, window_start, window_end, total``; fails on an invalid line."""
    return jobs.window_sum_job(spark, _src(data_dir, "pair_feed"), scratch_path(spark, "tumbling-keyed"), size_us,
                               keyed=True)


def sliding_sum_job(spark: SparkSession, data_dir: str, size_us: int = 30 * SECOND_US,
                    slide_us: int = 10 * SECOND_US) -> DataFrame:
    """``window_start, window_end, total`` per sliding window; fails on an invalid line."""
    return jobs.window_sum_job(spark, _src(data_dir, "number_feed"), scratch_path(spark, "sliding"), size_us,
                               slide_us)


def sliding_keyed_reduce_job(spark: SparkSession, data_dir: str, size_us: int = 30 * SECOND_US,
                             slide_us: int = 10 * SECOND_US) -> DataFrame:
    """``key, window_start, window_end, total`` per sliding window; fails on an invalid line."""
    return jobs.window_sum_job(spark, _src(data_dir, "pair_feed"), scratch_path(spark, "sliding-keyed"), size_us,
                               slide_us, keyed=True)


def session_sum_job(spark: SparkSession, data_dir: str, gap_us: int = 10 * SECOND_US) -> DataFrame:
    """``window_start, window_end, total`` per burst; fails on an invalid line."""
    return jobs.session_sum_job(spark, _src(data_dir, "number_feed"), scratch_path(spark, "sessions"), gap_us)


def session_keyed_reduce_job(spark: SparkSession, data_dir: str, gap_us: int = 10 * SECOND_US) -> DataFrame:
    """``key, window_start, window_end, total`` per key's burst; fails on an invalid line."""
    return jobs.session_sum_job(spark, _src(data_dir, "pair_feed"), scratch_path(spark, "sessions-keyed"), gap_us,
                                keyed=True)


def above_first(values: Column) -> Column:
    """The values greater than the first one, in order: a sample function of a whole window."""
    return F.filter(values, lambda v: v > F.get(values, 0))


def count_window_apply_job(spark: SparkSession, data_dir: str, fn: Callable[[Column], Column] = above_first,
                           size: int = 5) -> DataFrame:
    """``window_id, pos, n``: what ``fn`` returns for each full count window of the clean number feed."""
    return jobs.count_window_apply_job(spark, _src(data_dir, "clean_number_feed"), scratch_path(spark, "cw-apply"), fn, size)


def latest(earlier: Column, later: Column) -> Column:
    """The later of two values: an associative function that depends on their order."""
    return later


def window_reduce_by_spec_job(spark: SparkSession, data_dir: str, fn: Callable[[Column, Column], Column] = latest) -> DataFrame:
    """``spec_id, key, window_start, window_end, window_index, result``: ``fn`` over the values of every window of every setting."""
    settings = read_table(spark, data_dir, "window_specs")
    numbers, pairs = (jobs.window_reduce_job(spark, _src(data_dir, f"clean_{feed}"), scratch_path(spark, "window-reduce"), settings, fn, feed)
                      for feed in ("number_feed", "pair_feed"))
    return numbers.unionByName(pairs)


def session_corrections_job(spark: SparkSession, data_dir: str, gap_us: int = 10 * SECOND_US, interval_us: int = 60 * SECOND_US) -> DataFrame:
    """``published_at, change, key, window_start, window_end, total``: the sessions that each minute's lines withdraw and add."""
    return jobs.session_changes_job(spark, _src(data_dir, "clean_pair_feed"), scratch_path(spark, "session-changes"), gap_us, interval_us)


def trending_words_job(spark: SparkSession, data_dir: str, length_us: int = 600 * SECOND_US, k: int = 20) -> DataFrame:
    """``window_start, rank, word, count, previous``: the words whose use rose most in each ten minutes."""
    return jobs.trending_words_job(spark, _src(data_dir, "text_feed"), scratch_path(spark, "trending"), length_us, k)


def pair_running_sum_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """``seq, key, n, running_total`` computed as a stream over the pair feed."""
    return jobs.pair_running_sum_job(spark, _src(data_dir, "pair_feed"), scratch_path(spark, "running-sum"))


def ingest_line_feed_stream(spark: SparkSession, data_dir: str, feed: str = "pair_feed") -> DataFrame:
    """The distinct records of a feed written as a table by a stream, read back."""
    return jobs.ingest_job(spark, _src(data_dir, feed), scratch_path(spark, "ingest"))


# Plain SQL (DuckDB dialect) restating the results of the replayed jobs.
_TEXT_RECS = "recs AS (SELECT * FROM text_feed QUALIFY row_number() OVER (PARTITION BY seq) = 1)"

WORD_COUNT_JOB_SQL = "WITH " + _TEXT_RECS + """,
arrs AS (SELECT seq, received_at,
                CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END AS a FROM recs),
occ AS (SELECT seq, received_at, unnest(a) AS word, generate_subscripts(a, 1) - 1 AS pos FROM arrs)
SELECT seq::BIGINT AS seq, pos::INTEGER AS pos, word,
       row_number() OVER (PARTITION BY word ORDER BY received_at, seq, pos)::BIGINT AS count
FROM occ"""

TRENDING_WORDS_JOB_SQL = "WITH " + _TEXT_RECS + """,
occ AS (SELECT time_bucket(INTERVAL '10 minutes', received_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS w,
               unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                           ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM recs),
c AS (SELECT w, word, count(*) AS n FROM occ GROUP BY w, word),
r AS (SELECT c.w, c.word, c.n, coalesce(p.n, 0) AS previous
      FROM c LEFT JOIN c p ON p.word = c.word AND p.w = c.w - INTERVAL '10 minutes')
SELECT w AS window_start, (row_number() OVER (PARTITION BY w ORDER BY n - previous DESC, word))::INTEGER AS rank,
       word, n::BIGINT AS count, previous::BIGINT AS previous
FROM r WHERE n > previous QUALIFY rank <= 20"""

COUNT_WINDOW_APPLY_JOB_SQL = """
WITH recs AS (SELECT * FROM clean_number_feed QUALIFY row_number() OVER (PARTITION BY seq) = 1),
p AS (SELECT line::INTEGER AS n, row_number() OVER (ORDER BY received_at, seq) - 1 AS i, count(*) OVER () AS total FROM recs),
w AS (SELECT i // 5 AS window_id, i, n, first_value(n) OVER (PARTITION BY i // 5 ORDER BY i) AS first_n
      FROM p WHERE i < total - total % 5)
SELECT window_id::BIGINT AS window_id, (row_number() OVER (PARTITION BY window_id ORDER BY i) - 1)::INTEGER AS pos, n
FROM w WHERE n > first_n"""

COUNT_WINDOW_SUM_JOB_SQL = """
WITH recs AS (SELECT * FROM clean_number_feed QUALIFY row_number() OVER (PARTITION BY seq) = 1),
p AS (SELECT line::INTEGER AS n, row_number() OVER (ORDER BY received_at, seq) - 1 AS i FROM recs)
SELECT (i // 5)::BIGINT AS window_id, sum(n)::BIGINT AS total FROM p GROUP BY ALL HAVING count(*) = 5"""

WINDOW_REDUCE_BY_SPEC_JOB_SQL = """
WITH lines AS (
  SELECT 'number_feed' AS feed, seq, received_at, NULL AS key, line::INTEGER AS n
  FROM (SELECT * FROM clean_number_feed QUALIFY row_number() OVER (PARTITION BY seq) = 1)
  UNION ALL
  SELECT 'pair_feed', seq, received_at, string_split(line, ',')[1], string_split(line, ',')[2]::INTEGER
  FROM (SELECT * FROM clean_pair_feed QUALIFY row_number() OVER (PARTITION BY seq) = 1)),
r AS (SELECT s.*, CASE WHEN s.keyed THEN l.key END AS k, l.seq, l.received_at, l.n, epoch_us(l.received_at) AS us
      FROM lines l JOIN window_specs s ON s.feed = l.feed),
counted AS (SELECT *, (row_number() OVER (PARTITION BY spec_id, k ORDER BY received_at, seq) - 1) // count_size AS i
            FROM r WHERE kind = 'count'),
timed AS (SELECT *, coalesce(slide_us, size_us) AS slide,
                 unnest(generate_series(0, size_us // coalesce(slide_us, size_us) - 1)) AS back
          FROM r WHERE kind IN ('tumbling', 'sliding')),
gaps AS (SELECT *, coalesce(us - lag(us) OVER (PARTITION BY spec_id, k ORDER BY received_at, seq) > gap_us, true) AS opens
         FROM r WHERE kind = 'session'),
chained AS (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY spec_id, k ORDER BY received_at, seq) AS session FROM gaps)
SELECT spec_id, k AS key, NULL::TIMESTAMPTZ AS window_start, NULL::TIMESTAMPTZ AS window_end, i::BIGINT AS window_index,
       arg_max(n, (received_at, seq)) AS result
FROM counted GROUP BY spec_id, k, i, count_size HAVING count(*) = count_size
UNION ALL
SELECT spec_id, k, make_timestamptz((us // slide - back) * slide), make_timestamptz((us // slide - back) * slide + size_us), NULL,
       arg_max(n, (received_at, seq))
FROM timed GROUP BY ALL
UNION ALL
SELECT spec_id, k, min(received_at), make_timestamptz(max(us) + any_value(gap_us)), NULL, arg_max(n, (received_at, seq))
FROM chained GROUP BY spec_id, k, session"""

SESSION_CORRECTIONS_JOB_SQL = """
WITH r AS (SELECT string_split(line, ',')[1] AS key, string_split(line, ',')[2]::INTEGER AS n, epoch_us(sent_at) AS s, epoch_us(received_at) AS a
           FROM (SELECT * FROM clean_pair_feed QUALIFY row_number() OVER (PARTITION BY seq) = 1) WHERE sent_at IS NOT NULL),
t AS (SELECT unnest(generate_series(min(a) // 60000000 + 1, max(a) // 60000000 + 1)) * 60000000 AS t FROM r),
g AS (SELECT t, key, s, n, coalesce(s - lag(s) OVER (PARTITION BY t, key ORDER BY s, a) > 10000000, true) AS opens FROM r JOIN t ON a < t),
c AS (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY t, key ORDER BY s RANGE UNBOUNDED PRECEDING) AS i FROM g),
held AS (SELECT t, key, min(s) AS f, max(s) AS l, sum(n)::BIGINT AS total FROM c GROUP BY t, key, i),
changes AS (
  SELECT 'add' AS change, * FROM (SELECT * FROM held EXCEPT SELECT t + 60000000, key, f, l, total FROM held)
  UNION ALL
  SELECT 'withdraw', * FROM (SELECT t + 60000000 AS t, key, f, l, total FROM held WHERE t < (SELECT max(t) FROM t) EXCEPT SELECT * FROM held))
SELECT make_timestamptz(t) AS published_at, change, key, make_timestamptz(f) AS window_start, make_timestamptz(l + 10000000) AS window_end, total
FROM changes"""

KAFKA_RELAY_JOB_SQL = "WITH " + _TEXT_RECS + """
SELECT seq::BIGINT AS seq, 'lines-relay' AS topic, NULL::BLOB AS key, encode(line) AS value FROM recs"""

TEXT_FILE_SINK_SQL = "WITH " + _TEXT_RECS + " SELECT line FROM recs"

FAN_OUT_DELIVERY_SQL = "WITH " + _TEXT_RECS + """
SELECT t.target_id::BIGINT AS target_id, r.seq::BIGINT AS seq, r.line
FROM recs r JOIN sink_targets t ON t.enabled"""


def watermarked_event_window_sum(spark: SparkSession, data_dir: str, size_us: int = 10 * SECOND_US,
                                 delay: str = "10 seconds") -> DataFrame:
    """``key, window_start, window_end, total`` per event-time window, late rows beyond the watermark dropped."""
    return jobs.watermarked_event_window_sum(spark, _src(data_dir, "pair_feed"), scratch_path(spark, "event-wm"),
                                             size_us, delay)


def wall_clock_window_emit(spark: SparkSession, data_dir: str, size_us: int = 10 * SECOND_US) -> DataFrame:
    """``key, window_start, window_end, total`` per window, emitted by wall-clock timeouts.

    Windows over the number feed have a null key; those of the pair feed are per key.
    """
    pairs = jobs.wall_clock_window_job(spark, _src(data_dir, "pair_feed"), scratch_path(spark, "wall-clock"), size_us)
    numbers = jobs.wall_clock_window_job(spark, _src(data_dir, "number_feed"), scratch_path(spark, "wall-clock"), size_us, keyed=False)
    return pairs.unionByName(numbers.withColumn("key", F.lit(None).cast("string")))
