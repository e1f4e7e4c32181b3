"""Quality classifier: a sparse ensemble of readable rules.

Shallow decision trees are grown on text statistics; every path from a root to
a node becomes a rule, a conjunction of thresholds.  Logistic regression with
an L1 penalty keeps the few rules that matter, and these are compiled into one
Spark column expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.statistics import counts_of
from rillet.llm.tables import labelled, stored

MAX_TRAINING_ROWS = 20_000

#: One condition: statistic, whether it must exceed the threshold, threshold.
Condition = tuple[str, bool, float]
Rule = tuple[Condition, ...]


def text_statistics() -> dict[str, Column]:
    """The statistics that rules may use, from the counts of a text."""
    c = F.col
    words, lines = F.greatest(c("n_words"), F.lit(1)), F.greatest(c("n_lines"), F.lit(1))
    letters = F.greatest(c("n_upper") + c("n_lower"), F.lit(1))
    return {
        "words": F.log1p("n_words"),
        "word_length": c("word_chars") / words,
        "longest_word": F.log1p("longest_word"),
        "symbols": c("n_symbols") / words,
        "shouts": c("n_shouts") / words,
        "digits": c("n_digits") / words,
        "capitals": c("n_upper") / letters,
        "distinct_words": c("n_distinct_words") / words,
        "repeated_words": c("n_repeat_words") / words,
        "repeated_lines": c("n_dup_lines") / lines,
        "ended_lines": c("n_ended_lines") / lines,
        "words_per_line": F.log1p(words / lines),
    }


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; ``score`` is their logistic sum as a column expression."""

    intercept: float
    rules: dict[Rule, float]

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.rules.items():
            total = total + F.when(holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule) -> Column:
    """Whether every condition of the rule is met."""
    met = F.lit(True)
    for name, above, threshold in rule:
        met = met & (F.col(name) > threshold if above else F.col(name) <= threshold)
    return met


def tree_paths(node, names: list[str], path: Rule = ()) -> list[Rule]:
    """The rule of every node below the root of a fitted tree."""
    if node.getClass().getSimpleName() == "LeafNode":
        return [path] if path else []
    name, threshold = names[node.split().featureIndex()], node.split().threshold()
    return ([path] if path else []) + [
        rule for child, above in ((node.leftChild(), False), (node.rightChild(), True))
        for rule in tree_paths(child, names, (*path, (name, above, threshold)))]


def fit_rules(training: DataFrame, names: list[str], trees: int = 12, depth: int = 3,
              penalty: float = 0.002) -> RuleEnsemble:
    """Fit the ensemble to rows with the statistics ``names`` and a 0/1 ``label``.

    With no row, or rows of one label only, there are no rules and the score is
    the smoothed share of label 1.
    """
    counts = dict(training.groupBy("label").count().collect())
    ones, zeros = counts.get(1, 0), counts.get(0, 0)
    if not ones or not zeros:
        return RuleEnsemble(math.log((ones + 0.5) / (zeros + 0.5)), {})
    rows = VectorAssembler(inputCols=names, outputCol="statistics").transform(training)
    forest = RandomForestClassifier(featuresCol="statistics", numTrees=trees, maxDepth=depth, seed=7).fit(rows)
    rules = sorted({rule for tree in forest.trees for rule in tree_paths(tree._call_java("rootNode"), names)})
    met = array_to_vector(F.array(*(holds(rule).cast("double") for rule in rules)))
    fitted = LogisticRegression(featuresCol="met", elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(
        training.select("label", met.alias("met")))
    kept = {rule: float(weight) for rule, weight in zip(rules, fitted.coefficients) if weight}
    return RuleEnsemble(float(fitted.intercept), kept)


def classify_quality(docs: DataFrame, labels: DataFrame, learns: Column,
                     max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, its statistics and ``score``, the probability of quality 1.

    Labels are learned from documents for which ``learns`` (an expression over
    ``doc_id``) is true, at most ``max_rows`` of them, chosen by a hash of the
    id; every document is scored on its whole text.  A null text counts as
    empty, and repeated rows get equal scores.
    """
    statistics = text_statistics()
    counted = docs.select("doc_id", counts_of(F.col("text")).alias("c")).select("doc_id", "c.*")
    described = stored(counted.select("doc_id", *(s.cast("double").alias(n) for n, s in statistics.items())), "statistics")
    known = described.where(learns).join(labelled(labels, "quality"), "doc_id")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).drop("doc_id")
    model = fit_rules(stored(sample.repartition(4), "quality-sample"), list(statistics))
    return described.withColumn("score", model.score())
