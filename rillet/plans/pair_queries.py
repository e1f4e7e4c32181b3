"""Queries over ``key,value`` lines (``pair_feed``): parsing, running totals,
keyed count and time windows, sessions, sketches and caller-supplied reducers.
``*_SQL`` constants restate results in plain SQL (DuckDB dialect) for the tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.parsing import render_pair
from rillet.operators import count_windows as cw
from rillet.operators import custom, sketches
from rillet.operators.ordering import ordered_prefix
from rillet.operators.quality import late_rows
from rillet.operators.time_windows import sessionize, window_sum
from rillet.plans.inputs import arrival_times, pairs
from rillet.sources.feeds import read_feed, records

SECOND_US = 1_000_000

# Distinct pair records that pass the rule, with key and value.
PAIRS_CTE = """
recs AS (SELECT * FROM pair_feed QUALIFY row_number() OVER (PARTITION BY seq) = 1),
prs AS (SELECT seq, received_at, sent_at, string_split(line, ',')[1] AS key,
               TRY_CAST(string_split(line, ',')[2] AS INTEGER) AS n
        FROM recs
        WHERE contains(regexp_replace(line, ',+$', ''), ',')
          AND regexp_full_match(string_split(line, ',')[2], '[+-]?[0-9]+')
          AND TRY_CAST(string_split(line, ',')[2] AS INTEGER) IS NOT NULL)
"""

PARSE_PAIRS_SQL = "WITH " + PAIRS_CTE + "SELECT seq::BIGINT AS seq, received_at, key, n FROM prs"

CONSOLE_RENDER_PAIRS_SQL = "WITH " + PAIRS_CTE + \
    "SELECT seq::BIGINT AS seq, '(' || key || ',' || n::VARCHAR || ')' AS text FROM prs"

PAIR_RUNNING_SUM_SQL = "WITH " + PAIRS_CTE + """
SELECT seq::BIGINT AS seq, key, n,
       sum(n) OVER (PARTITION BY key ORDER BY received_at, seq ROWS UNBOUNDED PRECEDING)::BIGINT AS running_total
FROM prs"""

KEYED_COUNT_WINDOW_SUM_SQL = "WITH " + PAIRS_CTE + """,
pos AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY received_at, seq) - 1 AS p,
               count(*) OVER (PARTITION BY key) AS c FROM prs)
SELECT key, (p // 5)::BIGINT AS window_id, sum(n)::BIGINT AS total FROM pos
WHERE p < c - c % 5 GROUP BY ALL"""

TUMBLING_SUM_KEYED_SQL = "WITH " + PAIRS_CTE + """
SELECT key, make_timestamp(epoch_us(received_at) // 10000000 * 10000000) AS window_start,
       make_timestamp(epoch_us(received_at) // 10000000 * 10000000 + 10000000) AS window_end,
       sum(n)::BIGINT AS total
FROM prs GROUP BY ALL"""

SLIDING_SUM_KEYED_SQL = "WITH " + PAIRS_CTE + """,
starts AS (SELECT key, n, epoch_us(received_at) // 10000000 * 10000000 - k * 10000000 AS s
           FROM prs, range(3) t(k))
SELECT key, make_timestamp(s) AS window_start, make_timestamp(s + 30000000) AS window_end,
       sum(n)::BIGINT AS total
FROM starts GROUP BY ALL"""

_SESSIONS_BODY = """,
flagged AS (SELECT *, CASE WHEN epoch_us({ts}) - lag(epoch_us({ts})) OVER (PARTITION BY key ORDER BY {ts}, seq)
                               <= 10000000 THEN 0 ELSE 1 END AS f FROM prs WHERE {ts} IS NOT NULL),
sess AS (SELECT *, sum(f) OVER (PARTITION BY key ORDER BY {ts}, seq) AS sid FROM flagged)
"""

SESSION_SUM_KEYED_SQL = "WITH " + PAIRS_CTE + _SESSIONS_BODY.format(ts="received_at") + """
SELECT key, make_timestamp(min(epoch_us(received_at))) AS window_start,
       make_timestamp(max(epoch_us(received_at)) + 10000000) AS window_end, sum(n)::BIGINT AS total
FROM sess GROUP BY key, sid"""

SESSION_STATS_KEYED_SQL = "WITH " + PAIRS_CTE + _SESSIONS_BODY.format(ts="received_at") + """
SELECT key, make_timestamp(min(epoch_us(received_at))) AS window_start,
       make_timestamp(max(epoch_us(received_at)) + 10000000) AS window_end,
       count(*)::BIGINT AS records, sum(n)::BIGINT AS total, min(n) AS min_n, max(n) AS max_n
FROM sess GROUP BY key, sid"""

EVENT_TIME_SESSION_SUM_KEYED_SQL = "WITH " + PAIRS_CTE + _SESSIONS_BODY.format(ts="sent_at") + """
SELECT key, make_timestamp(min(epoch_us(sent_at))) AS window_start,
       make_timestamp(max(epoch_us(sent_at)) + 10000000) AS window_end, sum(n)::BIGINT AS total
FROM sess GROUP BY key, sid"""

EVENT_TIME_TUMBLING_KEYED_SUM_SQL = "WITH " + PAIRS_CTE + """
SELECT key, make_timestamp(epoch_us(sent_at) // 10000000 * 10000000) AS window_start,
       make_timestamp(epoch_us(sent_at) // 10000000 * 10000000 + 10000000) AS window_end,
       sum(n)::BIGINT AS total
FROM prs WHERE sent_at IS NOT NULL GROUP BY ALL"""

UDAF_WINDOW_REDUCE_MAX_SQL = "WITH " + PAIRS_CTE + """
SELECT key, make_timestamp(epoch_us(received_at) // 10000000 * 10000000) AS window_start,
       make_timestamp(epoch_us(received_at) // 10000000 * 10000000 + 10000000) AS window_end,
       max(n) AS result
FROM prs GROUP BY ALL"""

UDTF_WINDOW_APPLY_SORTED_SQL = "WITH " + PAIRS_CTE + """,
framed AS (SELECT key, epoch_us(received_at) // 10000000 * 10000000 AS s, n FROM prs)
SELECT key, make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end,
       (row_number() OVER (PARTITION BY key, s ORDER BY n) - 1)::INTEGER AS pos, n
FROM framed"""

LATE_ROW_REPORT_SQL = """
WITH recs AS (SELECT * FROM pair_feed QUALIFY row_number() OVER (PARTITION BY seq) = 1),
timed AS (SELECT seq, sent_at, received_at,
                 max(epoch_us(sent_at)) OVER (ORDER BY received_at, seq
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
          FROM recs WHERE sent_at IS NOT NULL)
SELECT seq::BIGINT AS seq, sent_at, received_at, (m - epoch_us(sent_at))::BIGINT AS lateness_us
FROM timed WHERE m - epoch_us(sent_at) > 10000000"""


def parse_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``seq, received_at, key, n`` for every distinct pair record that passes the rule."""
    return pairs(spark, data_dir).select("seq", "received_at", "key", "n")


def console_render_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``seq, text``: each valid pair as a console prints it, ``(key,n)``."""
    return pairs(spark, data_dir, "seq").select("seq", render_pair(F.col("key"), F.col("n")).alias("text"))


def pair_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """``seq, key, n, running_total`` per key in arrival order (hot keys split by time range)."""
    rows = ordered_prefix(pairs(spark, data_dir), order=("received_at", "seq"), by=["key"],
                          pos_col="_pos", sum_col="n", running_col="running_total",
                          cut_from=arrival_times(spark, data_dir, "pair_feed"))
    return rows.select("seq", "key", "n", "running_total")


def keyed_count_window_sum(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """``key, window_id, total``: per key, sum of each full count window of that key's values."""
    assigned = cw.assign_count_windows(pairs(spark, data_dir), size, by=["key"],
                                       cut_from=arrival_times(spark, data_dir, "pair_feed"))
    return cw.count_window_sum(assigned, by=["key"])


def tumbling_sum_keyed(spark: SparkSession, data_dir: str, size_us: int = 10 * SECOND_US) -> DataFrame:
    """``key, window_start, window_end, total`` per tumbling window of receive time."""
    return window_sum(pairs(spark, data_dir), "received_at", size_us, by=["key"])


def sliding_sum_keyed(spark: SparkSession, data_dir: str, size_us: int = 30 * SECOND_US,
                      slide_us: int = 10 * SECOND_US) -> DataFrame:
    """``key, window_start, window_end, total`` per sliding window of receive time."""
    return window_sum(pairs(spark, data_dir), "received_at", size_us, slide_us, by=["key"])


def session_sum_keyed(spark: SparkSession, data_dir: str, gap_us: int = 10 * SECOND_US) -> DataFrame:
    """``key, window_start, window_end, total`` per key's burst of arrivals."""
    return sessionize(pairs(spark, data_dir), "received_at", gap_us, by=["key"])


def session_stats_keyed(spark: SparkSession, data_dir: str, gap_us: int = 10 * SECOND_US) -> DataFrame:
    """Per key session: bounds, ``records``, ``total``, ``min_n``, ``max_n``."""
    return sessionize(pairs(spark, data_dir), "received_at", gap_us, by=["key"], stats=True)


def event_time_tumbling_keyed_sum(spark: SparkSession, data_dir: str, size_us: int = 10 * SECOND_US) -> DataFrame:
    """Per key, sums per tumbling window of the sender's clock; late rows included."""
    timed = pairs(spark, data_dir, "seq", "sent_at").where(F.col("sent_at").isNotNull())
    return window_sum(timed, "sent_at", size_us, by=["key"])


def event_time_session_sum_keyed(spark: SparkSession, data_dir: str, gap_us: int = 10 * SECOND_US) -> DataFrame:
    """Per key, sums per session of the sender's clock; late rows may merge sessions."""
    timed = pairs(spark, data_dir, "seq", "sent_at").where(F.col("sent_at").isNotNull())
    return sessionize(timed, "sent_at", gap_us, by=["key"])


def udaf_window_reduce_max(spark: SparkSession, data_dir: str,
                           fn: Callable[[Column, Column], Column] = lambda acc, x: F.greatest(acc, x),
                           size_us: int = 10 * SECOND_US) -> DataFrame:
    """``key, window_start, window_end, result``: ``fn`` folded over each key's window."""
    return custom.window_reduce(pairs(spark, data_dir), "received_at", size_us, fn, by=["key"])


def sorted_values(key, start, end, values: list) -> list:
    """Sample whole-window function: the window's values in ascending order."""
    return sorted(values)


def udtf_window_apply_sorted(spark: SparkSession, data_dir: str, fn=sorted_values,
                             size_us: int = 10 * SECOND_US) -> DataFrame:
    """``key, window_start, window_end, pos, n``: rows returned by ``fn`` per key and window."""
    return custom.window_apply(pairs(spark, data_dir), "received_at", size_us, fn, by=["key"])


def approx_distinct_keys_per_window(spark: SparkSession, data_dir: str, size_us: int = 30 * SECOND_US,
                                    slide_us: int = 10 * SECOND_US) -> DataFrame:
    """``window_start, window_end, distinct_keys`` (HyperLogLog sketch) per sliding window."""
    return sketches.approx_distinct_per_window(pairs(spark, data_dir), "received_at", "key", size_us, slide_us)


def heavy_hitter_keys(spark: SparkSession, data_dir: str, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """``key, est_count`` for keys above ``phi`` of valid records (Misra-Gries)."""
    return sketches.heavy_hitters(pairs(spark, data_dir, "seq"), "key", phi, eps)


def late_row_report(spark: SparkSession, data_dir: str, delay_us: int = 10 * SECOND_US) -> DataFrame:
    """``seq, sent_at, received_at, lateness_us`` for rows trailing the latest sender time by > delay."""
    recs = records(read_feed(spark, data_dir, "pair_feed"), "seq", "received_at", "sent_at")
    return late_rows(recs, delay_us, cut_from=arrival_times(spark, data_dir, "pair_feed"))
