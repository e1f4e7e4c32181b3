"""Words of prose lines and their counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.parsing import upper_line, words
from rillet.operators.time_windows import window_aggregate


def split_words(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ("seq",)) -> DataFrame:
    """One row per word occurrence: ``*keep, pos, word`` (``pos`` 0-based in the line)."""
    return lines.select(*keep, F.posexplode(words(F.col(line_col))).alias("pos", "word"))


def count_words(word_rows: DataFrame, word_col: str = "word") -> DataFrame:
    """``word, count``: occurrences per distinct (byte-equal) word.

    A partial count per map task goes into the shuffle, so frequent words cost
    one row per task, not one per occurrence.
    """
    return word_rows.groupBy(word_col).agg(F.count(F.lit(1)).alias("count"))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Current total of each word over all lines."""
    return count_words(split_words(lines, line_col, keep=()))


def case_folded_word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Word count after full Unicode upper-casing of each line."""
    return word_count(lines.select(upper_line(F.col(line_col)).alias(line_col)), line_col)


def windowed_word_count(lines: DataFrame, ts_col: str, size_us: int, slide_us: int | None = None,
                        line_col: str = "line") -> DataFrame:
    """``word, window_start, window_end, count`` per time window of ``ts_col``."""
    occurrences = lines.select(ts_col, F.explode(words(F.col(line_col))).alias("word"))
    return window_aggregate(occurrences, ts_col, size_us, slide_us, by=["word"],
                            aggs=[F.count(F.lit(1)).alias("count")])


def rising_words(counts: DataFrame, length_us: int, k: int) -> DataFrame:
    """The ``k`` words of each window whose count rose most against the window before.

    ``counts`` has one row ``window_start, word, count`` per window and word.
    Each count is also handed to the next window as its ``previous``, which
    saves a join.  Equal rises rank by word.
    Output: ``window_start, rank, word, count, previous``.
    """
    own = F.struct("window_start", F.col("count"), F.lit(0).cast("long").alias("previous"))
    following = F.struct(F.timestamp_micros(F.unix_micros("window_start") + int(length_us)).alias("window_start"),
                         F.lit(0).cast("long").alias("count"), F.col("count").alias("previous"))
    paired = (counts.select("word", F.explode(F.array(own, following)).alias("_w")).groupBy("_w.window_start", "word")
                    .agg(F.sum("_w.count").alias("count"), F.sum("_w.previous").alias("previous")))
    by_rise = Window.partitionBy("window_start").orderBy(F.desc(F.col("count") - F.col("previous")), "word")
    return (paired.where(F.col("count") > F.col("previous")).withColumn("rank", F.row_number().over(by_rise))
                  .where(F.col("rank") <= int(k)).select("window_start", "rank", "word", "count", "previous"))


def word_associations(lines: DataFrame) -> DataFrame:
    """Every two neighbouring words of ``line``: ``first_word, second_word, count, lift``.

    ``lift`` is how many times more often they occur together than if words
    followed each other by chance.  Pairs are counted before they are joined
    with their words' counts, so a common word is a matter of its distinct partners.
    The words' counts come from the lines, which are shorter than their lists of pairs.
    """
    found = lines.select(words(F.col("line")).alias("w")).where(F.size("w") > 1)
    neighbours = F.transform(F.slice("w", 2, F.size("w")), lambda word, i: F.struct(F.get("w", i).alias("first_word"), word.alias("second_word")))
    counted = found.select(F.inline(neighbours)).groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("count"))
    firsts = found.select(F.explode(F.slice("w", 1, F.size("w") - 1)).alias("first_word")).groupBy("first_word").agg(F.count(F.lit(1)).alias("f"))
    seconds = found.select(F.explode(F.slice("w", 2, F.size("w"))).alias("second_word")).groupBy("second_word").agg(F.count(F.lit(1)).alias("s"))
    total = found.agg(F.sum(F.size("w") - 1)).scalar()
    lift = F.col("count").cast("double") * total / (F.col("f").cast("double") * F.col("s"))
    return counted.join(firsts, "first_word").join(seconds, "second_word").select("first_word", "second_word", "count", lift.alias("lift"))
