"""Token alignment against a walk through both token lists, on made-up texts."""

import hashlib
import random
from collections import Counter, defaultdict
from functools import reduce

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rillet.llm.queries import tokenizer_alignment
from rillet.llm.token_alignment import TokenizerPair, aligned_tokens, close, in_a_row, join, parts
from rillet.llm.tables import prepare
from rillet.llm.vocabulary import default_piece_model, default_tokenizer

BITS = ["a", "b", "the ", " of", "'s", "'", "n't", "。", "中文", "東京", "é", "é", "  ", "\n", "!", "1", "23", "<|endoftext|>", "<s>", "😀", "ß", "\t", "Wort"]


def made_up(rng, size):
    return "".join(rng.choices(BITS, k=size))


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair.load(default_tokenizer(), default_piece_model())


def walked(texts):
    """Per text: token numbers, groups, links and their strength in all texts, from the tokenizers' own libraries."""
    words, pieces = Tokenizer.from_file(default_tokenizer()), SentencePieceProcessor(model_file=default_piece_model())
    words.encode_special_tokens = True
    found = []
    for text in texts:
        spelled = (f" {text}" if text else "").encode()
        model = pieces.encode(text or "")
        b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in model]
        if not text or b"".join(piece for _, piece in b) != spelled:
            found.append(None)
            continue
        encoded = words.encode(f" {text}", add_special_tokens=False)
        # A token that ends inside a character has the end of that character as its offset: count bytes by the ids instead.
        letters = {chr(n): n for n in [*range(33, 127), *range(161, 173), *range(174, 256)]}
        letters |= {chr(256 + i): n for i, n in enumerate(n for n in range(256) if n not in letters.values())}
        a = [(i, bytes(letters[c] for c in words.id_to_token(i))) for i in encoded.ids]
        ends = []
        for tokens in (a, b):
            at, mine = 0, {}
            for i, token in tokens:
                at += len(token)
                mine[at] = i
            ends.append(mine)
        groups = []
        walks = [iter(mine.items()) for mine in ends]
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append(tuple([i for _, i in iter(walk.__next__, (end, mine[end]))] + [mine[end]] for walk, mine in zip(walks, ends)))
        found.append((len(a), len(b), groups))
    counts = Counter((a[-1], b[-1]) for f in found if f for a, b in f[2])
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    rows = []
    for f in found:
        if f is None:
            rows.append((0, 0, 0, 0, 0, 0, ""))
            continue
        links = [(a[-1], b[-1]) for a, b in f[2]]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in f[2])
        rows.append((f[0], f[1], len(links), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
                     hashlib.sha256(text.encode()).hexdigest()))
    return rows


def test_fragments_join_in_any_order(pair):
    def groups(fragment):
        return in_a_row([close(fragment.head, fragment.head.a_ends[-1:]), fragment.closed])

    rng = random.Random(1)
    for _ in range(200):
        text = made_up(rng, rng.randint(1, 60))
        whole = groups(pair.fragment(f" {text}", 0, f" {text}", 0))
        pieces = [pair.fragment(*part) for part in parts(text, pair, rng.randint(1, 20))]
        middle = rng.randint(1, len(pieces))
        for joined in (reduce(join, pieces), reduce(join, [reduce(join, pieces[:middle]), *pieces[middle:]]), reduce(lambda right, left: join(left, right), pieces[::-1])):
            assert groups(joined).text == whole.text and groups(joined)[2:] == whole[2:] and not len(joined.tail.a)


def test_long_texts_in_parts_equal_whole_ones(spark, pair):
    prepare(spark)
    rng = random.Random(2)
    rows = [(i, made_up(rng, rng.randint(0, 300))) for i in range(40)] + [(40, None), (40, None), (None, "x" * 500), (None, "x" * 500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as row", "2 as part", "3 as words").repartition(3)
    whole, cut = (sorted(map(str, aligned_tokens(docs, pair, part, 3).collect())) for part in (10_000, 17))
    assert whole == cut and len(whole) == len(rows)
    assert aligned_tokens(docs.limit(0), pair).count() == 0


def test_tokenizer_alignment_query(spark, tmp_dir):
    rng = random.Random(3)
    texts = [*(made_up(rng, rng.randint(0, 80)) for _ in range(60)), None, "", " ", "a ▁b", "中文 " * 20_000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    found = tokenizer_alignment(spark, tmp_dir)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, found.collect())) == [(i, *row) for i, row in enumerate(walked(texts))]
