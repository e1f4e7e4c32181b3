"""Corpus operators on small made-up rows: exact results, odd input, held-out accuracy."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rillet.llm import embedding_neighbours, packing
from rillet.llm.embedding_neighbours import linked_embeddings
from rillet.llm.language import language_of, learn_profiles
from rillet.llm.mixing import mix_sources, mixed_documents, shard_blocks, target_words, words_taken
from rillet.llm.quality_rules import judge_quality
from rillet.llm.repeated_passages import remove_repeats, without_repeats
from rillet.llm.rule_ensemble import classify_quality
from rillet.llm.section_tokens import section_token_counts
from rillet.llm.statistics import COUNTS, text_counts
from rillet.llm.suffixes import sort_suffixes
from rillet.llm.tables import prepare
from rillet.llm.toxicity import fit_weights, learn_toxicity
from rillet.llm.vocabulary import Vocabulary, default_tokenizer

SCHEMA = "doc_id bigint, text string, lang string, source string, score double, row_id string"


def prose(seed: int, words: int = 60, letters: str = "abcdefgh") -> str:
    """Invented sentences for the tests."""
    rng = random.Random(seed)
    said = ["".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(words)]
    return ". ".join(" ".join(said[i:i + 8]).capitalize() for i in range(0, words, 8)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: near copies, repeated passages, nulls, empty, repeated and very long texts; odd extra columns."""
    prepare(spark)
    near = prose(1, 200).replace(prose(1, 200).split()[100], "changed", 1)
    texts = [prose(1, 200), near, prose(2), prose(2), prose(3) + " " + prose(2), None, "", " \n\t", "?!", "ab " * 400, prose(4, 40_000), "été 😀 über " * 30]
    rows = [(i, t, None if i % 4 == 3 else "xx", f"s{i % 3}" if i % 5 else None, 0.5, "r") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2], (None, prose(5), None, None, None, None)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(default_tokenizer())


def test_text_counts():
    counts = dict(zip(COUNTS, text_counts("a b c d e f\na b c d e f\n\n # Up! \x0b")))
    assert counts["n_words"] == 14 and counts["word_chars"] == 16 and counts["n_symbols"] == 1
    assert counts["n_dup_lines"] == 1 and counts["n_repeat_words"] == 12
    assert text_counts(None) == (0,) * len(COUNTS)


def test_quality_votes_drop_noise_and_keep_prose(spark):
    noise = [" ".join(w + "$$$" for w in prose(i).split()) for i in range(20)]
    table = spark.createDataFrame([*((i, prose(i)) for i in range(100)), *((100 + i, t) for i, t in enumerate(noise)), (200, None)], "doc_id bigint, text string")
    good = {r.doc_id: r.good_probability for r in judge_quality(table).collect()}
    assert min(good[i] for i in range(100)) > 0.9 and max(good[i] for i in range(100, 120)) < 0.5 and 0 <= good[200] <= 1


def test_quality_classifier_on_held_out_documents(spark):
    rows = [(i, " ".join(w + "&&" for w in prose(i).split()) if i % 3 == 0 else prose(i)) for i in range(300)] + [(None, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id bigint, quality int")
    scored = classify_quality(table, labels, F.col("doc_id") % 5 > 0).collect()
    assert len(scored) == 301
    assert all((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in scored if r.doc_id is not None and r.doc_id % 5 == 0)
    assert classify_quality(table, labels.limit(0), F.lit(True)).first().score == 0.5


def test_toxicity_learns_word_beginnings_and_ignores_groups(spark):
    rows = [(i, prose(i) + (f" zzuk{'abcdefg'[i % 7]} people" if i % 4 == 0 else " the muslims here" if i % 4 == 1 else "")) for i in range(400)]
    table = spark.createDataFrame([*rows, (None, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id bigint, toxic int")
    model = learn_toxicity(table, labels, F.col("doc_id") % 5 > 0)
    assert all((model.probability(t) >= 0.5) == (i % 4 == 0) for i, t in rows if i % 5 == 0)
    assert 0 <= table.where("doc_id is null").select(model.score(F.col("text"))).first()[0] <= 1
    plain = np.array([[1, 0], [1, 0], [0, 0], [0, 0]], np.float32)
    swapped = plain[:, ::-1].copy()
    fair, free = fit_weights(plain, swapped, np.array([1, 1, 0, 0]))[1], fit_weights(plain, plain, np.array([1, 1, 0, 0]))[1]
    assert abs(fair[0] - fair[1]) < 0.2 * abs(free[0] - free[1])


def test_language_profiles(spark):
    kinds = {"aa": "abcdef", "bb": "efghij", "cc": "ñéüabz"}
    table = spark.createDataFrame([(i, prose(i, 50, letters), lang) for i, (lang, letters) in enumerate(list(kinds.items()) * 20)], "doc_id bigint, text string, lang string")
    profiles = learn_profiles(table.where("doc_id % 4 <> 2"))
    found = table.select("lang", language_of(F.col("text"), profiles).alias("f")).collect()
    assert all(r.lang == r.f.lang and 0 < r.f.score <= 1 for r in found)
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    assert {tuple(r.f) for r in odd.select(language_of(F.col("text"), profiles).alias("f")).collect()} == {("und", 0.0)}
    assert learn_profiles(table.limit(0)) == {}


def test_unlabelled_texts_stay(spark):
    table = spark.createDataFrame([(1, "été", None), (2, "12 !?", None), (3, None, None)], "doc_id bigint, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.recognise_language(spark, table, "").collect()] == [1]


def test_token_ids_equal_the_tokenizers_library(vocabulary):
    theirs = Tokenizer.from_file(default_tokenizer())
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab 1\n\t'sé😀 ., 　<|>Z", k=rng.randint(0, 60))) for _ in range(2000)] + ["a<|endoftext|> b", "don't  stop   "]
    assert all(vocabulary.ids(t).tolist() == theirs.encode(t, add_special_tokens=False).ids for t in texts)


def test_section_tokens_add_up(docs, vocabulary):
    whole = {r.doc_id: len(vocabulary.ids(r.text)) for r in docs.where("doc_id is not null").collect() if r.text is not None}
    for rule in ("first", "last", "share"):
        found = section_token_counts(docs.dropDuplicates(["doc_id"]), vocabulary, rule=rule).groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()
        assert {r.doc_id: round(r.n) for r in found if r.doc_id is not None} == whole
    lines = section_token_counts(docs.limit(1).select("doc_id", F.lit("a\n\n\nb").alias("text")), vocabulary)
    assert [(r.start, r.length) for r in lines.orderBy("section").collect()] == [(0, 2), (2, 1), (3, 1), (4, 1)]


def test_packing_places_every_piece_once(docs, vocabulary):
    placed = packing.pack(packing.token_pieces(docs, vocabulary), group_size=10).toPandas()
    total = sum(len(vocabulary.ids(r.text)) + 1 for r in docs.collect())
    assert placed.length.sum() == total and placed.length.max() <= 2048
    for _, rows in placed.sort_values("offset").groupby("sequence_id"):
        ends = rows.length.cumsum()
        assert rows.offset.tolist() == [0, *ends[:-1]] and ends.iloc[-1] <= 2048
    assert packing.pack(packing.token_pieces(docs.limit(0), vocabulary)).count() == 0


def test_packed_sequences_hold_the_token_ids(spark, docs, vocabulary):
    placed = corpus_pipeline.pack_sequences(spark, docs.where("doc_id >= 4").dropDuplicates(["doc_id"]), "").collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all(len(r.ids) == r.length for r in placed)
    for doc_id in {r.doc_id for r in placed}:
        ids = [i for r in sorted((r for r in placed if r.doc_id == doc_id), key=lambda r: r.piece) for i in r.ids]
        assert ids == [*vocabulary.ids(texts[doc_id]).tolist(), 0]


def test_packing_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(0)
    for _ in range(200):
        lengths = rng.integers(1, 65, rng.integers(1, 40))
        assert packing.fewest_sequences(lengths, 64) <= packing.best_fit_decreasing(lengths, 64)[0].max() + 1
    assert packing.fewest_sequences(np.full(7, 40), 64) == 7


def test_targets_and_shards():
    assert target_words([100, 10, 100]) == pytest.approx([150.0, 30.0, 30.0])
    assert target_words([]) == [] and target_words([0, 5]) == [0.0, 5.0]
    quotas = np.array([50, 7, 0, 13])
    parts = [shard_blocks(i, 9, quotas, 0) for i in range(9)]
    for source, quota in enumerate(quotas):
        taken = sorted(b for first, count in parts for b in range(first[source], first[source] + count[source]))
        assert taken == list(range(quota))


def test_mix_meets_targets_and_keeps_texts(docs):
    taken = words_taken(mix_sources(docs, "doc_id", block_words=500, shard_blocks_each=4)).toPandas()
    assert len(taken) == docs.count() and (taken.taken <= 3 * taken["size"]).all()
    assert (taken.taken % taken["size"].clip(lower=1) == 0).all()
    for target, rows in taken.groupby("target"):
        assert abs(rows.taken.sum() - target) <= rows["size"].max() / 2 + 1
    mixed = mixed_documents(docs, block_words=500)
    assert {r.text for r in mixed.collect()} <= {r.text for r in docs.collect()}
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").encode().split()) for r in mixed.collect()) == taken.taken.sum()
    assert mixed_documents(docs.limit(0)).count() == 0


def test_pipeline_finds_copies_that_differ_by_a_common_notice(spark):
    """Each made-up text is there without and with a notice, which is too long to pass as a small change."""
    texts = [text for i in range(100, 130) for text in (prose(i, 150), f"{prose(i, 150)} {prose(99, 45)}")]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, table, "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 60, 2))


def test_suffix_order():
    rng = np.random.default_rng(1)
    for _ in range(100):
        data = rng.integers(97, 97 + int(rng.integers(1, 5)), int(rng.integers(1, 200))).astype(np.uint8)
        wanted, text = rng.random(len(data)) < rng.random(), data.tobytes()
        assert sort_suffixes(data, wanted, 256).tolist() == sorted(np.flatnonzero(wanted).tolist(), key=lambda i: text[i:])


def test_repeated_passages_against_all_strings(docs):
    found = {(r.doc.doc_id, r.doc.text): (r.n_bytes, bytes(r.kept)) for r in remove_repeats(docs, group_bytes=5000).collect()}
    seen = set()
    for number, text in sorted(found, key=lambda d: (d[0] is None, d[0])):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                covered[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        assert found[number, text] == (len(data), bytes(b for b, c in zip(data, covered) if not c)), number
    cut = without_repeats(docs)
    assert cut.columns == docs.columns and cut.where("doc_id = 3").count() == 0 and cut.where("doc_id = 5 and text is null").count() == 1


def test_linked_embeddings_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    centers = rng.standard_normal((40, 16))
    points = [(centers[i % 40] + (0.03 if i % 2 else 0.3) * rng.standard_normal(16)).tolist() for i in range(400)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], points[0]]
    rows = [(i, p, i % 3 if i != 5 else None) for i, p in enumerate([*points, *odd])]
    found = {r.vec_id: r for r in linked_embeddings(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    unit = np.array([np.array(p) / np.linalg.norm(p) for p in points])
    near = (unit @ unit.T >= 0.98) & (np.arange(400)[:, None] % 3 == np.arange(400) % 3)
    near[5], near[:, 5] = False, False
    for i in range(400):
        extra = int(406 % 3 == i % 3 and i != 5 and unit[i] @ unit[0] >= 0.98)
        assert found[i].n_links == near[i].sum() - (i != 5) + extra, i
    assert all(found[i].n_links == 0 and found[i].kept for i in range(400, 406))
    assert linked_embeddings(spark.createDataFrame([], "vec_id bigint, embedding array<double>, label int")).count() == 0


def linked(spark, points, **options):
    """``(n_links, component_id)`` of made-up vectors, all with one label."""
    table = spark.createDataFrame([(i, [float(x) for x in p], 0) for i, p in enumerate(points)], "vec_id bigint, embedding array<double>, label int")
    return [(r.n_links, r.component_id) for r in linked_embeddings(table, **options).orderBy("vec_id").collect()]


def test_close_copies_do_not_hide_links_to_another_family(spark):
    angle = np.arccos(0.985)
    exact = [(1, 0, 0)] * 50 + [(np.cos(angle), np.sin(angle), 0)] * 50
    assert linked(spark, exact) == [(99, 0)] * 100
    noisy = np.array(exact) + 1e-5 * np.random.default_rng(3).standard_normal((100, 3))
    assert linked(spark, noisy) == [(99, 0)] * 100


def test_lone_pairs_in_crowded_groups_are_compared(spark, monkeypatch):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((600, 24)) + 1.5  # one common direction crowds the vectors on the same sides
    points = np.concatenate([base, base + 0.1 * rng.standard_normal(base.shape)])
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    true = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    assert true.sum() > 1000
    monkeypatch.setattr(embedding_neighbours, "audit", lambda *_: 1.0)
    assert sum(n for n, _ in linked(spark, points)) >= 0.99 * true.sum()


def test_low_recall_ends_in_a_comparison_of_all_vectors(spark, monkeypatch):
    nothing = lambda vectors, *_: vectors.select(F.col("node").alias("group"), "node")
    monkeypatch.setattr(embedding_neighbours, "plane_buckets", nothing)
    family = [(1, 0.001 * i, 0) for i in range(60)]
    assert linked(spark, [*family, (0, 0, 1), (0, 0.01, 1)], attempts=1) == [(59, 0)] * 60 + [(1, 60)] * 2


def test_audit_counts_lone_pairs_as_much_as_large_families(spark):
    # Made-up counts: a family of 200 with all its links, and 5 pairs without theirs.
    points = [(1, 0.0001 * i, *[0] * 5) for i in range(200)] + [(0, 0.01 * (i % 2), *np.eye(5)[i // 2]) for i in range(10)]
    units = [(i, 0, bytearray((np.array(p, float) / np.linalg.norm(p)).tobytes()), 1) for i, p in enumerate(points)]
    vectors = spark.createDataFrame(units, "node bigint, space bigint, unit binary, copies bigint")
    links = spark.createDataFrame([(i, 199) for i in range(200)], "node bigint, n_links bigint")
    assert embedding_neighbours.audit(vectors, links, 0.98, 500) == 0


def test_neighbours_of_one_vector_meet_in_blocks(spark):
    vectors = spark.range(500).select(F.col("id").alias("node"), F.lit(b"").alias("unit"), F.lit(1).alias("copies"))
    met = embedding_neighbours.meetings(vectors.select(F.lit(7).alias("group"), "node"), vectors, 50).toPandas()
    sides = [set(rows.node) for _, rows in met.groupby(["low", "high"])]
    assert len(sides) == 55 and max(map(len, sides)) < 200
    together = np.zeros((500, 500), bool)
    for nodes in sides:
        together[np.ix_(list(nodes), list(nodes))] = True
    assert together.all()
