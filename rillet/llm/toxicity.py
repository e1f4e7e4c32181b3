"""Toxicity classifier that does not react to the mere mention of a group.

A logistic model reads words and word beginnings.  Besides fitting the labels,
training swaps group names in the labelled texts ("the Jewish neighbours" ->
"the Muslim neighbours") and penalises every change of the score, so a group's
name cannot become evidence of toxicity.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.tables import labelled, stored

MAX_PER_CLASS = 4_000
FEATURES = 1_000
BEGINNINGS = (3, 4, 5, 6)
#: Least difference between the labels, in standard errors, that a feature must show; chance alone stays below it.
SIGNIFICANCE = 5.0

#: Names of groups in English, German, French and Spanish. Words of one row can replace each other.
GROUP_NAMES = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("black", "white", "asian", "latino", "arab", "indigenous"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "deaf", "blind", "elderly", "young"),
    ("christen", "muslime", "juden", "hindus", "buddhisten", "atheisten"),
    ("frauen", "männer", "mädchen", "jungen"),
    ("flüchtlinge", "einwanderer", "ausländer", "einheimische"),
    ("chrétiens", "musulmans", "juifs", "hindous", "bouddhistes", "athées"),
    ("femmes", "hommes", "filles", "garçons"),
    ("réfugiés", "immigrés", "étrangers", "autochtones"),
    ("cristianos", "musulmanes", "judíos", "hindúes", "budistas", "ateos"),
    ("mujeres", "hombres", "chicas", "chicos"),
    ("refugiados", "inmigrantes", "extranjeros", "nativos"),
)

_WORD = re.compile(r"[^\W\d_]+")


def word_counts(text: str | None) -> Counter:
    """Lower-case words of letters and how often each occurs."""
    return Counter(_WORD.findall((text or "").lower()))


def swap_table(groups=GROUP_NAMES) -> dict[str, str]:
    """Each group name and the next one of its row, which takes its place in a counterfactual text."""
    return {name: row[(i + 1) % len(row)] for row in groups for i, name in enumerate(row)}


def features(words: Counter) -> Counter:
    """Counts of the words and of their beginnings (``idio*`` for ``idiot``)."""
    found = Counter(words)
    for word, times in words.items():
        for size in BEGINNINGS:
            if len(word) <= size:
                break
            found[word[:size] + "*"] += times
    return found


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of log-scaled feature counts."""

    intercept: float
    weights: dict[str, float]

    def probability(self, text: str | None) -> float:
        weights, found = self.weights, Counter()
        for word, times in word_counts(text).items():
            if word in weights:
                found[word] += times
            for size in BEGINNINGS:
                if len(word) <= size:
                    break
                beginning = word[:size] + "*"
                if beginning in weights:
                    found[beginning] += times
        total = self.intercept + sum(weights[f] * np.log1p(n) for f, n in found.items())
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))

    def score(self, text: Column) -> Column:
        """The probability of toxicity for a text column; a null text counts as empty."""
        def scores(texts: pa.Array) -> pa.Array:
            return pa.array([self.probability(t) for t in texts.to_pylist()], pa.float64())

        return F.arrow_udf(scores, "double").asNondeterministic()(text)


def select_features(sample: DataFrame, size: int) -> list[str]:
    """At most ``size`` features whose document frequencies differ most, and significantly, between the labels."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            in_toxic, in_other = Counter(), Counter()
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                (in_toxic if label else in_other).update(features(word_counts(text)).keys())
            names = list(in_toxic | in_other)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array([in_toxic[n] for n in names], pa.int64()),
                 pa.array([in_other[n] for n in names], pa.int64())], names=["feature", "toxic", "other"])

    counts = sample.select("text", "label").mapInArrow(count, "feature string, toxic bigint, other bigint")
    totals = sample.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    share = lambda name, total: (F.col(name) + 0.5) / (float(total) + 1)
    both = (F.col("toxic") + F.col("other") + 1) / (float(sum(totals)) + 2)
    spread = F.sqrt(both * (1 - both)) * float(np.sqrt(1 / totals[0] + 1 / totals[1]))
    gap = F.abs(share("toxic", totals[0]) - share("other", totals[1])) / spread
    summed = counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    chosen = summed.where((F.col("toxic") + F.col("other") >= 3) & (gap >= SIGNIFICANCE)).orderBy(F.desc(gap), "feature").limit(size)
    return [row.feature for row in chosen.select("feature").collect()]


def vectors(sample: DataFrame, names: list[str], swaps: dict[str, str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature matrices of the sampled texts as they are and with group names swapped, and the labels."""
    place = {name: i for i, name in enumerate(names)}

    def vector(words: Counter) -> list[float]:
        row = np.zeros(len(place), np.float32)
        for name, times in features(words).items():
            if name in place:
                row[place[name]] = np.log1p(times)
        return row.tobytes()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain, swapped = [], []
            for text in batch["text"].to_pylist():
                words = word_counts(text)
                plain.append(vector(words))
                changed = Counter()
                for word, times in words.items():
                    changed[swaps.get(word, word)] += times
                swapped.append(vector(changed) if swaps.keys() & words.keys() else None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(plain, pa.binary()), pa.array(swapped, pa.binary()), batch["label"]],
                names=["plain", "swapped", "label"])

    rows = sample.select("text", "label").mapInArrow(describe, "plain binary, swapped binary, label int").collect()
    matrix = lambda cells: np.frombuffer(b"".join(cells), np.float32).reshape(-1, len(names))
    return (matrix(r.plain for r in rows), matrix(r.swapped or r.plain for r in rows),
            np.array([r.label for r in rows], np.float32))


def fit_weights(plain: np.ndarray, swapped: np.ndarray, labels: np.ndarray, fairness: float = 10.0,
                decay: float = 1e-5, steps: int = 400) -> tuple[float, np.ndarray]:
    """Logistic regression with a penalty on squared score changes between ``plain`` and ``swapped``."""
    n, width = plain.shape
    moved = np.flatnonzero((plain != swapped).any(axis=1))
    change = plain[moved] - swapped[moved]
    weights, intercept = np.zeros(width, np.float32), 0.0
    mean, square = np.zeros(width), np.zeros(width)
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-(plain @ weights + intercept))) - labels
        slope = error @ plain / n + decay * weights
        if len(moved):
            slope = slope + fairness * (change @ weights) @ change / len(moved)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights = (weights - 0.03 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
        intercept -= 0.3 * float(error.mean())
    return intercept, weights


def learn_toxicity(docs: DataFrame, labels: DataFrame, learns: Column, max_per_class: int = MAX_PER_CLASS,
                   feature_count: int = FEATURES, groups=GROUP_NAMES) -> ToxicityModel:
    """Fit the model to labelled documents for which ``learns`` (over ``doc_id``) is true.

    At most ``max_per_class`` documents of each label are used, chosen by a hash
    of the id; the intercept is then moved to the true share of toxic documents.
    Without documents of both labels the score is their smoothed share.
    """
    known = labelled(labels, "toxic").where(learns)
    chosen = known.withColumn("rank", F.row_number().over(
        Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id"))).where(F.col("rank") <= max_per_class)
    # At most max_per_class rows of each label: small enough to send to the texts, which then stay where they are.
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label"), "toxicity-sample")
    counts = dict(known.join(docs.select("doc_id"), "doc_id").groupBy("label").count().collect())
    ones, zeros = counts.get(1, 0), counts.get(0, 0)
    base = np.log((ones + 0.5) / (zeros + 0.5))
    names = select_features(sample, feature_count) if ones and zeros else []
    if not names:
        return ToxicityModel(float(base), {})
    plain, swapped, target = vectors(sample, names, swap_table(groups))
    intercept, weights = fit_weights(plain, swapped, target)
    sampled = np.log((target.sum() + 0.5) / ((1 - target).sum() + 0.5))
    return ToxicityModel(float(intercept + base - sampled), {n: float(w) for n, w in zip(names, weights)})
