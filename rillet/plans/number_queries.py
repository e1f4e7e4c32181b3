"""Queries over integer lines (``number_feed``): parsing, filters, count windows
and time windows of receive time.  ``*_SQL`` constants restate results in plain
SQL (DuckDB dialect) for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import count_windows as cw
from rillet.operators import sketches
from rillet.operators.time_windows import sessionize, window_sum
from rillet.plans.inputs import arrival_times, numbers

SECOND_US = 1_000_000

# Distinct integer records that pass the rule, with their 0-based arrival position.
NUMBERS_CTE = """
recs AS (SELECT * FROM number_feed QUALIFY row_number() OVER (PARTITION BY seq) = 1),
nums AS (SELECT seq, received_at, TRY_CAST(line AS INTEGER) AS n FROM recs
         WHERE regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL),
pos AS (SELECT *, row_number() OVER (ORDER BY received_at, seq) - 1 AS p FROM nums),
full_win AS (SELECT *, p // 5 AS window_id, p % 5 AS wpos FROM pos
             WHERE p < (SELECT count(*) - count(*) % 5 FROM nums))
"""

PARSE_INT_LINES_SQL = "WITH " + NUMBERS_CTE + \
    "SELECT seq::BIGINT AS seq, received_at, n FROM nums"

THRESHOLD_FILTER_JOB_SQL = "WITH " + NUMBERS_CTE + \
    "SELECT seq::BIGINT AS seq, n FROM nums WHERE n >= 5"

COUNT_WINDOW_ASSIGN_SQL = "WITH " + NUMBERS_CTE + """
SELECT seq::BIGINT AS seq, n, window_id::BIGINT AS window_id, wpos::INTEGER AS pos FROM full_win"""

COUNT_WINDOW_SUM_SQL = "WITH " + NUMBERS_CTE + """
SELECT window_id::BIGINT AS window_id, sum(n)::BIGINT AS total FROM full_win GROUP BY window_id"""

COUNT_WINDOW_REDUCE_SQL = COUNT_WINDOW_SUM_SQL

COUNT_WINDOW_FOLD_DIFFERENCE_SQL = "WITH " + NUMBERS_CTE + """
SELECT window_id::BIGINT AS window_id,
       list_reduce(list(n::BIGINT ORDER BY wpos), lambda x, y: x - y)::BIGINT AS result
FROM full_win GROUP BY window_id"""

COUNT_WINDOW_SORT_SQL = "WITH " + NUMBERS_CTE + """
SELECT window_id::BIGINT AS window_id,
       (row_number() OVER (PARTITION BY window_id ORDER BY n) - 1)::INTEGER AS pos, n
FROM full_win"""

FILTERED_COUNT_WINDOW_SUM_SQL = """
WITH recs AS (SELECT * FROM number_feed QUALIFY row_number() OVER (PARTITION BY seq) = 1),
nums AS (SELECT seq, received_at, TRY_CAST(line AS INTEGER) AS n FROM recs
         WHERE regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) >= 5),
pos AS (SELECT *, row_number() OVER (ORDER BY received_at, seq) - 1 AS p FROM nums)
SELECT (p // 5)::BIGINT AS window_id, sum(n)::BIGINT AS total FROM pos
WHERE p < (SELECT count(*) - count(*) % 5 FROM nums) GROUP BY 1"""

TUMBLING_SUM_SQL = "WITH " + NUMBERS_CTE + """
SELECT make_timestamp(epoch_us(received_at) // 10000000 * 10000000) AS window_start,
       make_timestamp(epoch_us(received_at) // 10000000 * 10000000 + 10000000) AS window_end,
       sum(n)::BIGINT AS total
FROM nums GROUP BY ALL"""

SLIDING_SUM_SQL = "WITH " + NUMBERS_CTE + """,
starts AS (SELECT n, epoch_us(received_at) // 10000000 * 10000000 - k * 10000000 AS s FROM nums, range(3) t(k))
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 30000000) AS window_end, sum(n)::BIGINT AS total
FROM starts GROUP BY ALL"""

SESSION_SUM_SQL = "WITH " + NUMBERS_CTE + """,
flagged AS (SELECT *, CASE WHEN epoch_us(received_at) - lag(epoch_us(received_at))
                               OVER (ORDER BY received_at, seq) <= 10000000 THEN 0 ELSE 1 END AS f FROM nums),
sess AS (SELECT *, sum(f) OVER (ORDER BY received_at, seq) AS sid FROM flagged)
SELECT make_timestamp(min(epoch_us(received_at))) AS window_start,
       make_timestamp(max(epoch_us(received_at)) + 10000000) AS window_end, sum(n)::BIGINT AS total
FROM sess GROUP BY sid"""


def _count_windows(spark: SparkSession, data_dir: str, values: DataFrame, size: int) -> DataFrame:
    """Full count windows of ``values``, with arrival-time ranges cut from the raw feed column."""
    return cw.assign_count_windows(values, size, cut_from=arrival_times(spark, data_dir, "number_feed"))


def parse_int_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``seq, received_at, n`` for every distinct integer record that passes the rule."""
    return numbers(spark, data_dir).select("seq", "received_at", "n")


def threshold_filter_job(spark: SparkSession, data_dir: str, threshold: int = 5) -> DataFrame:
    """``seq, n`` for valid integer records with ``n >= threshold``."""
    return numbers(spark, data_dir, "seq").where(F.col("n") >= threshold).select("seq", "n")


def count_window_assign(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """``seq, n, window_id, pos``: arrival-ordered count windows, full windows only."""
    return _count_windows(spark, data_dir, numbers(spark, data_dir), size)


def count_window_sum(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """``window_id, total``: 64-bit sum of each full count window."""
    return cw.count_window_sum(_count_windows(spark, data_dir, numbers(spark, data_dir), size))


def count_window_reduce(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """``window_id, total``: left fold with addition, seeded by the first value."""
    return cw.count_window_fold(_count_windows(spark, data_dir, numbers(spark, data_dir), size),
                                lambda acc, x: acc + x)


def count_window_fold_difference(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """``window_id, result``: left fold with subtraction, which exposes order and seed."""
    return cw.count_window_fold(_count_windows(spark, data_dir, numbers(spark, data_dir), size),
                                lambda acc, x: acc - x, out="result")


def count_window_sort(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """``window_id, pos, n``: each full window's values in ascending order."""
    return cw.count_window_sorted(_count_windows(spark, data_dir, numbers(spark, data_dir), size))


def filtered_count_window_sum(spark: SparkSession, data_dir: str, threshold: int = 5, size: int = 5) -> DataFrame:
    """Keep ``n >= threshold``, then sum each full count window of the kept values."""
    kept = numbers(spark, data_dir).where(F.col("n") >= threshold)
    return cw.count_window_sum(_count_windows(spark, data_dir, kept, size))


def tumbling_sum(spark: SparkSession, data_dir: str, size_us: int = 10 * SECOND_US) -> DataFrame:
    """``window_start, window_end, total`` per tumbling window of receive time."""
    return window_sum(numbers(spark, data_dir), "received_at", size_us)


def sliding_sum(spark: SparkSession, data_dir: str, size_us: int = 30 * SECOND_US,
                slide_us: int = 10 * SECOND_US) -> DataFrame:
    """``window_start, window_end, total`` per sliding window of receive time."""
    return window_sum(numbers(spark, data_dir), "received_at", size_us, slide_us)


def session_sum(spark: SparkSession, data_dir: str, gap_us: int = 10 * SECOND_US) -> DataFrame:
    """``window_start, window_end, total`` per burst closed by more than ``gap_us`` of silence."""
    return sessionize(numbers(spark, data_dir), "received_at", gap_us)


def approx_window_quantiles(spark: SparkSession, data_dir: str, size_us: int = 10 * SECOND_US) -> DataFrame:
    """``window_start, window_end, p50, p90, p99`` per tumbling window (approximate)."""
    return sketches.window_quantiles(numbers(spark, data_dir), "received_at", "n", size_us)
