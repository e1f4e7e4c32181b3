"""Neighbouring words on hand-made lines, against plain Python."""

from collections import Counter

from feeds import feed
from rillet.operators.text import word_associations
from rillet.sources.feeds import records
from test_parsing import python_words

LINES = ["a b a b", "a  b", "b a ", "", " ", "  ", "a", "the a the b the the", "the a the b the the", "é É", None]


def test_word_pairs_match_python(spark):
    found = word_associations(records(feed(spark, LINES, copies=[0, 7]), "seq", "line"))
    pairs = Counter(p for line in LINES if line is not None for w in [python_words(line)] for p in zip(w, w[1:]))
    first, second = Counter(), Counter()
    for (a, b), n in pairs.items():
        first[a] += n
        second[b] += n
    want = {(a, b): (n, n * pairs.total() / (first[a] * second[b])) for (a, b), n in pairs.items()}
    assert {(r.first_word, r.second_word): (r["count"], r.lift) for r in found.collect()} == want
    assert word_associations(feed(spark, ["a", " ", ""])).count() == 0


def test_pairs_are_listed_once(spark):
    """Pairs take several times the room of their lines, so only their own counts are made from them."""
    plan = word_associations(feed(spark, LINES))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate inline") == 1
