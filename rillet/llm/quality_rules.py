"""Document quality by weak supervision.

Simple rules vote "good" or "bad" on a document, or abstain.  How far each rule
can be trusted is estimated by expectation-maximisation from the agreement of
the votes over the whole corpus, without labels, and the votes are weighed
accordingly into the probability that the document is good.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.statistics import counts_of
from rillet.llm.tables import stored


def rule_votes() -> dict[str, Column]:
    """Each rule's vote on the counts of a text: 1 good, -1 bad, 0 abstains.

    Rules that look for a defect never vote "good": one defect is enough to
    spoil a text, and its absence says little.
    """
    c = F.col
    words, lines = F.greatest(c("n_words"), F.lit(1)), F.greatest(c("n_lines"), F.lit(1))
    capitals = c("n_upper") / F.greatest(c("n_upper") + c("n_lower"), F.lit(1))
    symbols, shouts, length = c("n_symbols") / words, c("n_shouts") / words, c("word_chars") / words
    usual_words = length.between(3, 10) & (capitals <= 0.3) & (symbols <= 0.1)
    bad = lambda condition: F.when(condition, -1).otherwise(0)
    good = lambda condition: F.when(condition & (c("n_words") > 0), 1).otherwise(0)
    return {
        "many_symbols": bad(symbols > 0.1),
        "many_capitals": bad(capitals > 0.3),
        "many_shouts": bad(shouts > 0.1),
        "repeated_lines": bad(c("n_dup_lines") > 0.3 * lines),
        "repeated_passages": bad(c("n_repeat_words") > 0.1 * words),
        "unfinished_lines": bad(c("n_ended_lines") < 0.5 * lines),
        "few_distinct_words": bad(c("n_distinct_words") < 0.3 * words),
        "odd_word_length": bad(~length.between(3, 10)),
        "plain_characters": good((symbols + shouts <= 0.01) & (capitals <= 0.1)),
        "whole_sentences": good((c("n_ended_lines") >= 0.9 * lines) & usual_words),
        "varied_wording": good((c("n_distinct_words") > 0.5 * words) & (c("n_repeat_words") <= 0.02 * words) & usual_words),
    }


def estimate_accuracies(votes: np.ndarray, times: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Each rule's accuracy when it votes, from vote patterns and how often each occurs.

    Rules are taken to err independently and to be better than chance.  A rule
    starts at 0.8, and ten imagined votes of that accuracy steady rare rules.
    """
    accuracy = np.full(votes.shape[1], 0.8)
    for _ in range(rounds):
        good = times * posterior(votes, accuracy)
        bad = times - good
        right = good @ (votes == 1) + bad @ (votes == -1) + 8
        accuracy = np.clip(right / (times @ (votes != 0) + 10), 0.6, 0.995)
    return accuracy


def posterior(votes: np.ndarray, accuracy: np.ndarray) -> np.ndarray:
    """The probability of "good" for each vote pattern; 0.5 if every rule abstains."""
    return 1 / (1 + np.exp(-votes @ np.log(accuracy / (1 - accuracy))))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, every count of its text, ``good_probability``.

    A null or empty text gets the counts 0; only the defect rules speak on it.
    Repeated rows are judged alike, each on its own.  Only the vote patterns
    (at most 2 to the number of rules) and their frequencies reach the driver.
    """
    votes = rule_votes()
    counted = stored(docs.select("doc_id", counts_of(F.col("text")).alias("c")).select("doc_id", "c.*"), "text-counts")
    patterns = counted.groupBy(*(vote.alias(name) for name, vote in votes.items())).count().collect()
    table = np.array([row[:-1] for row in patterns]).reshape(-1, len(votes))
    accuracy = estimate_accuracies(table, np.array([row[-1] for row in patterns], float))
    evidence = sum((vote * float(weight) for vote, weight in zip(votes.values(), np.log(accuracy / (1 - accuracy)))), F.lit(0.0))
    return counted.withColumn("good_probability", 1 / (1 + F.exp(-evidence)))
