"""Feed hygiene: ingest into a clean table, quarantine of unparsable lines, and
the report of redelivered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.parsing import int_error, pair_error
from rillet.operators.quality import duplicate_deliveries, sender_health, split_by_rule
from rillet.plans.inputs import arrival_times, parsed_numbers, parsed_pairs
from rillet.session import scratch_path
from rillet.sources.feeds import FEED_SCHEMA, FEEDS, read_feed, records

DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT feed, seq::BIGINT AS seq, count(*)::BIGINT AS copies FROM (
  SELECT 'text_feed' AS feed, seq FROM text_feed UNION ALL
  SELECT 'number_feed', seq FROM number_feed UNION ALL
  SELECT 'pair_feed', seq FROM pair_feed)
GROUP BY feed, seq HAVING count(*) > 1"""

INGEST_LINE_FEED_SQL = """
SELECT seq, received_at, sent_at, sender, line FROM pair_feed
QUALIFY row_number() OVER (PARTITION BY seq) = 1"""

BAD_LINE_QUARANTINE_SQL = """
WITH nrecs AS (SELECT * FROM number_feed QUALIFY row_number() OVER (PARTITION BY seq) = 1),
precs AS (SELECT * FROM pair_feed QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT 'number_feed' AS feed, seq::BIGINT AS seq, line, 'not_integer' AS reason FROM nrecs
WHERE NOT (regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL)
UNION ALL
SELECT 'pair_feed', seq::BIGINT, line,
       CASE WHEN NOT contains(regexp_replace(line, ',+$', ''), ',') THEN 'missing_field' ELSE 'not_integer' END
FROM precs
WHERE NOT (contains(regexp_replace(line, ',+$', ''), ',')
           AND regexp_full_match(string_split(line, ',')[2], '[+-]?[0-9]+')
           AND TRY_CAST(string_split(line, ',')[2] AS INTEGER) IS NOT NULL)"""


SENDER_HEALTH_REPORT_SQL = """
WITH rows AS (SELECT 'text_feed' AS feed, seq, sender, received_at, false AS bad FROM text_feed
  UNION ALL SELECT 'number_feed', seq, sender, received_at,
    NOT (regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL) FROM number_feed
  UNION ALL SELECT 'pair_feed', seq, sender, received_at,
    NOT (contains(regexp_replace(line, ',+$', ''), ',') AND regexp_full_match(string_split(line, ',')[2], '[+-]?[0-9]+')
         AND TRY_CAST(string_split(line, ',')[2] AS INTEGER) IS NOT NULL) FROM pair_feed),
recs AS (SELECT feed, seq, any_value(sender) AS sender, any_value(epoch_us(received_at)) AS arrival, any_value(bad) AS bad,
                count(*) - 1 AS copies FROM rows GROUP BY feed, seq),
gaps AS (SELECT *, arrival - lag(arrival) OVER (PARTITION BY feed, sender ORDER BY arrival) AS gap FROM recs)
SELECT feed, sender, count(*)::BIGINT AS records, sum(copies)::BIGINT AS copies,
       count(*) FILTER (WHERE bad)::BIGINT AS invalid, max(gap)::BIGINT AS longest_silence_us
FROM gaps GROUP BY feed, sender"""


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``feed, seq, copies`` for every seq stored more than once in its feed."""
    return duplicate_deliveries({name: read_feed(spark, data_dir, name) for name in FEEDS})


def sender_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``feed, sender, records, copies, invalid, longest_silence_us`` for every connection of every feed."""
    rules = {"text_feed": F.lit(None).cast("string"), "number_feed": int_error(F.col("line")),
             "pair_feed": pair_error(F.col("line"))}
    parts = [sender_health(read_feed(spark, data_dir, name), rule, arrival_times(spark, data_dir, name))
             .select(F.lit(name).alias("feed"), "*") for name, rule in rules.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def ingest_line_feed(spark: SparkSession, data_dir: str, feed: str = "pair_feed", out_path: str | None = None) -> DataFrame:
    """Write one row per distinct seq of a feed as a clean table, all five columns unchanged, and return the table.

    The table goes to ``out_path``, or to a fresh folder under the session's checkpoint root.
    """
    out_path = out_path or scratch_path(spark, "clean-feed")
    records(read_feed(spark, data_dir, feed)).write.parquet(out_path)
    return spark.read.schema(FEED_SCHEMA).parquet(out_path)


def quarantine_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(valid_numbers, valid_pairs, rejected)`` with ``rejected = feed, seq, line, reason``."""
    nrec = records(read_feed(spark, data_dir, "number_feed"), "seq", "received_at", "line")
    prec = records(read_feed(spark, data_dir, "pair_feed"), "seq", "received_at", "line")
    n_ok, n_bad = split_by_rule(nrec, int_error(F.col("line")))
    p_ok, p_bad = split_by_rule(prec, pair_error(F.col("line")))
    rejected = (n_bad.select(F.lit("number_feed").alias("feed"), "seq", "line", "reason")
                .unionByName(p_bad.select(F.lit("pair_feed").alias("feed"), "seq", "line", "reason")))
    return n_ok, p_ok, rejected


def bad_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """``feed, seq, line, reason`` for every record that fails its feed's rule; the others go to parsed tables beside it."""
    return spark.read.schema("feed string, seq long, line string, reason string").parquet(quarantine_job(spark, data_dir)["rejected"])


def quarantine_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict[str, str]:
    """Write rejected lines to their own table and valid lines to parsed tables.

    Returns the paths written: new folders under ``out_dir``, or under a fresh
    one in the session's checkpoint root.
    """
    out_dir = out_dir or scratch_path(spark, "quarantine")
    n_ok, p_ok, rejected = quarantine_split(spark, data_dir)
    paths = {"rejected": f"{out_dir}/rejected", "numbers": f"{out_dir}/numbers", "pairs": f"{out_dir}/pairs"}
    rejected.write.parquet(paths["rejected"])
    parsed_numbers(n_ok).write.parquet(paths["numbers"])
    parsed_pairs(p_ok).write.parquet(paths["pairs"])
    return paths
