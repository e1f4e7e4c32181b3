"""Queries over prose lines (``text_feed``): words, counts and caller-supplied maps.

Each ``*_SQL`` constant states the same result in plain SQL over the raw
tables (DuckDB dialect), used by the tests as an independent check.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.parsing import upper_line, words
from rillet.operators import custom, sketches, text
from rillet.operators.ordering import ordered_prefix
from rillet.plans.inputs import arrival_times, text_records

SECOND_US = 1_000_000

# Words of every distinct prose record, in SQL: the shared first steps.
WORDS_CTE = """
recs AS (SELECT * FROM text_feed QUALIFY row_number() OVER (PARTITION BY seq) = 1),
arrs AS (
  SELECT seq, received_at,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS a
  FROM recs),
words AS (SELECT seq, received_at, unnest(a) AS word, generate_subscripts(a, 1) - 1 AS pos FROM arrs)
"""

WORD_COUNT_SQL = "WITH " + WORDS_CTE + "SELECT word, count(*)::BIGINT AS count FROM words GROUP BY word"

SPLIT_WORDS_SQL = "WITH " + WORDS_CTE + "SELECT seq::BIGINT AS seq, pos::INTEGER AS pos, word FROM words"

WINDOWED_WORD_COUNT_SQL = "WITH " + WORDS_CTE + """
SELECT word, make_timestamp(epoch_us(received_at) // 10000000 * 10000000) AS window_start,
       make_timestamp(epoch_us(received_at) // 10000000 * 10000000 + 10000000) AS window_end,
       count(*)::BIGINT AS count
FROM words GROUP BY ALL"""

SLIDING_WORD_COUNT_SQL = "WITH " + WORDS_CTE + """,
starts AS (SELECT word, epoch_us(received_at) // 10000000 * 10000000 - k * 10000000 AS s
           FROM words, range(3) t(k))
SELECT word, make_timestamp(s) AS window_start, make_timestamp(s + 30000000) AS window_end,
       count(*)::BIGINT AS count
FROM starts GROUP BY ALL"""

UDTF_FLAT_MAP_LINES_SQL = "WITH " + WORDS_CTE + \
    "SELECT seq::BIGINT AS seq, pos::INTEGER AS pos, word AS value FROM words"


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word occurrence of every distinct prose record: ``seq, pos, word``."""
    return text.split_words(text_records(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total occurrences of each distinct word over all prose records: ``word, count``."""
    return text.word_count(text_records(spark, data_dir))


def case_folded_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count after full Unicode upper-casing of each line: ``word, count``."""
    return text.case_folded_word_count(text_records(spark, data_dir))


def windowed_word_count(spark: SparkSession, data_dir: str, size_us: int = 10 * SECOND_US) -> DataFrame:
    """Each word's occurrences per tumbling window of receive time."""
    return text.windowed_word_count(text_records(spark, data_dir, "seq", "received_at", "line"),
                                    "received_at", size_us)


def sliding_word_count(spark: SparkSession, data_dir: str, size_us: int = 30 * SECOND_US,
                       slide_us: int = 10 * SECOND_US) -> DataFrame:
    """Each word's occurrences per sliding window of receive time."""
    return text.windowed_word_count(text_records(spark, data_dir, "seq", "received_at", "line"),
                                    "received_at", size_us, slide_us)


def approx_distinct_words(spark: SparkSession, data_dir: str, lg_k: int = 18) -> DataFrame:
    """One row: estimated number of distinct words (HyperLogLog sketch)."""
    occurrences = text_records(spark, data_dir).select(F.explode(words(F.col("line"))).alias("word"))
    return sketches.approx_distinct(occurrences, "word", lg_k, out="distinct_words")


def heavy_hitter_words(spark: SparkSession, data_dir: str, phi: float = 0.001, eps: float = 0.0005) -> DataFrame:
    """Words above ``phi`` of all occurrences, with Misra-Gries estimates: ``word, est_count``."""
    occurrences = text_records(spark, data_dir).select(F.explode(words(F.col("line"))).alias("word"))
    return sketches.heavy_hitters(occurrences, "word", phi, eps)


def python_upper(line: str) -> str:
    """Full Unicode upper case in Python (``ß`` -> ``SS``), a sample one-to-one map."""
    return line.upper()


def python_words(line: str) -> list[str]:
    """The word split in Python, a sample one-to-many map (same rule as ``words``)."""
    if line == "":
        return [""]
    trimmed = line.rstrip(" ")
    return trimmed.split(" ") if trimmed else []


def udf_map_lines(spark: SparkSession, data_dir: str,
                  fn: Callable[[str], str | None] = python_upper) -> DataFrame:
    """``seq, value = fn(line)`` for every distinct prose record (Python function, Arrow batches)."""
    return custom.map_python(text_records(spark, data_dir), fn)


def udtf_flat_map_lines(spark: SparkSession, data_dir: str,
                        fn: Callable[[str], list] = python_words) -> DataFrame:
    """``seq, pos, value`` for every element of ``fn(line)`` (Python function, Arrow batches)."""
    return custom.flat_map_python(text_records(spark, data_dir), fn)


def map_lines_column(spark: SparkSession, data_dir: str,
                     fn: Callable[[Column], Column] = upper_line) -> DataFrame:
    """``seq, value = fn(line)`` with a Column function, kept inside the JVM."""
    return custom.map_column(text_records(spark, data_dir), fn)


def word_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """``seq, pos, word, count``: each word's count so far at every occurrence, in arrival order.

    The batch form of the streaming word-count job.  Occurrences are numbered
    per word in ``(received_at, seq, pos)`` order with the range-cut numbering,
    so a very frequent word is spread over many tasks.
    """
    occ = text.split_words(text_records(spark, data_dir, "seq", "received_at", "line"), keep=("seq", "received_at"))
    numbered = ordered_prefix(occ, order=("received_at", "seq", "pos"), by=["word"], pos_col="_k",
                              cut_from=arrival_times(spark, data_dir, "text_feed"))
    return numbered.select("seq", "pos", "word", (F.col("_k") + 1).alias("count"))


WORD_ASSOCIATIONS_SQL = "WITH " + WORDS_CTE + """,
pairs AS (SELECT a.word AS first_word, b.word AS second_word, count(*) AS count
          FROM words a JOIN words b ON b.seq = a.seq AND b.pos = a.pos + 1 GROUP BY ALL)
SELECT first_word, second_word, count::BIGINT AS count,
       count::DOUBLE * (sum(count) OVER ())::DOUBLE
       / ((sum(count) OVER (PARTITION BY first_word))::DOUBLE * (sum(count) OVER (PARTITION BY second_word))::DOUBLE) AS lift
FROM pairs"""


def word_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """``first_word, second_word, count, lift``: how much more often two words are neighbours than by chance."""
    return text.word_associations(text_records(spark, data_dir))
