"""Language identification by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent n-grams of one to three
characters, counted over all its documents.  A document gets the language whose
profile orders the document's own most frequent n-grams most alike: the sum of
the differences in rank ("out of place" distance) is smallest.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 400
UNDETERMINED = "und"

#: An n-gram is one integer: three code points of 21 bits, the first one highest, 0 for none.
_BITS = 21
_SPACE = 32
_FIRST, _SECOND = ~((1 << 2 * _BITS) - 1), ~((1 << _BITS) - 1)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point: its lower-case form if it is a letter, else a space."""
    table = np.full(0x110000, _SPACE, np.int64)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            table[code] = ord(letter.lower()[0])
    return table


def letter_codes(text: str | None) -> np.ndarray:
    """Code points of the text's letters in lower case, one space around each word; empty without a letter."""
    raw = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.concatenate(([_SPACE], _letters()[raw], [_SPACE]))
    kept = codes[np.append(True, (codes[1:] != _SPACE) | (codes[:-1] != _SPACE))]
    return kept if len(kept) > 1 else kept[:0]


def gram_counts(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of one to three characters, ascending, and how often each occurs."""
    if not len(codes):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    padded = np.append(codes, [0, 0])
    triples, times = np.unique((padded[:-2] << 2 * _BITS) | (padded[1:-1] << _BITS) | padded[2:], return_counts=True)
    grams, counts = [triples], [times]
    for mask in (_SECOND, _FIRST):
        prefix = triples & mask
        starts = np.flatnonzero(np.append(True, prefix[1:] != prefix[:-1]))
        grams.append(prefix[starts])
        counts.append(np.add.reduceat(times, starts))
    shorter = [(grams[0] & ~_SECOND) != 0, (grams[1] & ~_FIRST & _SECOND) != 0, grams[2] != _SPACE << 2 * _BITS]
    return (np.concatenate([g[k] for g, k in zip(grams, shorter)]),
            np.concatenate([c[k] for c, k in zip(counts, shorter)]))


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each ``lang`` value, most frequent first.

    Counts cover the whole text of every row; rows with a null ``lang`` or
    ``text`` teach nothing.  Ties go to the smaller n-gram code.  The result
    holds ``size`` numbers per language, whatever the size of the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = defaultdict(list)
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                texts[lang].append(letter_codes(text))
            for lang, codes in texts.items():
                grams, counts = gram_counts(np.concatenate(codes))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                    names=["lang", "gram", "times"])

    known = docs.select("lang", "text").where("lang is not null and text is not null")
    counts = known.mapInArrow(count, "lang string, gram bigint, times bigint").groupBy("lang", "gram").agg(
        F.sum("times").alias("times"))
    order = Window.partitionBy("lang").orderBy(F.desc("times"), "gram")
    best = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = defaultdict(list)
    for row in best.orderBy("lang", "rank").collect():
        profiles[row.lang].append(row.gram)
    return dict(profiles)


class RankMatcher:
    """Compares texts with language profiles."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.languages = sorted(profiles)
        self.size = max(map(len, profiles.values()), default=0)
        self.grams = np.unique(np.concatenate([np.empty(0, np.int64), *map(np.asarray, profiles.values())]).astype(np.int64))
        self.ranks = np.full((len(self.languages), len(self.grams) + 1), self.size, np.int64)
        for row, language in zip(self.ranks, self.languages):
            row[np.searchsorted(self.grams, profiles[language])] = np.arange(len(profiles[language]))

    def match(self, text: str | None) -> tuple[str, float]:
        """The nearest language and 1 minus the distance as a share of the largest possible one."""
        grams, counts = gram_counts(letter_codes(text))
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        best = grams[np.lexsort((grams, -counts))[:self.size]]
        places = np.searchsorted(self.grams, best)
        places[self.grams[np.minimum(places, len(self.grams) - 1)] != best] = len(self.grams)
        ranks = self.ranks[:, places]
        apart = np.where(ranks == self.size, self.size, np.abs(ranks - np.arange(len(best)))).sum(axis=1)
        nearest = int(apart.argmin())
        return self.languages[nearest], float(1 - apart[nearest] / (self.size * len(best)))


def language_of(text: Column, profiles: dict[str, list[int]]) -> Column:
    """A struct ``(lang, score)`` for a text column.

    ``lang`` is ``und`` with score 0 when the text is null or has no letter, or
    when there is no profile.  Equal distances go to the first language by code
    point.
    """
    matcher = RankMatcher(profiles)

    def identify(texts: pa.Array) -> pa.Array:
        found = [matcher.match(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            names=["lang", "score"])

    return F.arrow_udf(identify, "struct<lang: string, score: double>").asNondeterministic()(text)
