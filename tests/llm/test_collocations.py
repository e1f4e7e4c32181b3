"""Phrase mining against a plain count of every phrase, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

from rillet.llm import collocations as module
from rillet.llm.collocations import chunks, collocations
from rillet.llm.queries import phrase_collocations
from rillet.llm.tables import prepare

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def counted(rows, longest=3, least=10, absorbed=50, top=2000):
    """The same result from plain counts in memory."""
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= absorbed * found[p[i:i + k]]}
        scored = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1_000_000 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        result += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(result)


def texts(seed, rows):
    """Made-up texts of few words, with repeated sentences, odd spaces, punctuation and letters of several bytes."""
    rng = random.Random(seed)
    words = ["a", "B", "the", "The", "über", "ÉTÉ", "中文", "x-1", " ", "w5", "w6", "w7", "w8", "#"]
    marks = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", " !", "\x0b"]
    said = ["".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randint(0, 40))) for _ in range(rows // 3)]
    return [(rng.choice(["de", "en", None]), rng.choice(said)) for _ in range(rows)] + [("de", None), ("en", ""), ("fr", " . ")]


def test_equal_to_plain_counts(spark):
    prepare(spark)
    rows = texts(1, 150)
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as count", "2 as size", "3 as times").repartition(5)
    for options in ({}, {"longest": 5, "least": 4, "absorbed": 80, "top": 30}, {"longest": 2}):
        assert sorted(map(tuple, collocations(docs, **options).select(COLUMNS).collect())) == counted(rows, **options)
    assert collocations(docs.limit(0)).count() == 0


def test_chunks_cover_every_phrase_once():
    text = " ".join(f"w{i * i % 997}" for i in range(2000)) + ". end"
    found = chunks(text, 2)
    owned = [words[:len(words) - tail] for words, tail in ((chunk.split(), tail) for chunk, tail in found)]
    assert [word for part in owned for word in part] == text.replace(".", "").encode().split()
    assert len(found) > 50 and all(tail <= 2 for _, tail in found)
    moved = chunks("something else before " + text, 2)
    assert len(set(found) & set(moved)) >= len(set(found)) - 2


def test_large_counts_are_exact(spark, monkeypatch):
    prepare(spark)
    many = 3_000_000_000
    dictionary = [("en", b"a b", 0, many), ("en", b"a", 0, many + 7), ("en", b"b c", 0, many // 2)]
    spark_rows = spark.createDataFrame(dictionary, "lang string, chunk binary, tail int, times bigint")
    monkeypatch.setattr(module, "chunk_dictionary", lambda docs, overlap: spark_rows)
    found = {r.phrase: (r.a, r.l, r.r, r.score) for r in collocations(spark_rows).collect()}
    left, right = 2 * many + 7, many + many // 2
    assert found["a b"] == (many, left, right, 1_000_000 * many * many // (left * right))


def test_phrase_collocations_query(spark, tmp_dir):
    rows = texts(2, 90)
    spark.createDataFrame(rows, "lang string, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    found = phrase_collocations(spark, tmp_dir)
    assert found.columns == COLUMNS and sorted(map(tuple, found.collect())) == counted(rows)
