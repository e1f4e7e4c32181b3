"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers encode a space and the text.  Wherever a token of each ends at
the same byte, the tokens since the last such place form a group.  A long text
is encoded in parts on several tasks.  Each tokenizer has its own borders
between parts, where none of its tokens can cross, so a part gives a *fragment*:
open tokens at its start, closed groups, open tokens at its end.  Joining two
neighbouring fragments only aligns the open tokens between them.  Joining is
associative, so fragments are joined in a tree, a few neighbours at a time.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rillet.llm.vocabulary import Vocabulary

#: Characters of a part, at least, and neighbouring fragments joined at once.
PART, FAN = 32_768, 8
PART_FIELDS = ("words", "words_start", "pieces", "pieces_start")
TEXT_PART = pa.struct(list(zip(PART_FIELDS, [pa.string(), pa.int64()] * 2)))
PARTS_DDL = "array<struct<words: string, words_start: bigint, pieces: string, pieces_start: bigint>>"
ALIGNED = pa.struct([("n_a", pa.int64()), ("n_b", pa.int64()), ("groups", pa.string()), ("links", pa.list_(pa.int32()))])
ALIGNED_DDL = "struct<n_a: bigint, n_b: bigint, groups: string, links: array<int>>"
SPACE = "▁"


class Open(NamedTuple):
    """Tokens ``a`` and ``b`` of the two tokenizers and the bytes where they end."""
    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray

    def __add__(self, other: Open) -> Open:
        return Open(*map(np.concatenate, zip(self, other)))

    def split(self, end: int) -> tuple[Open, Open]:
        """The tokens that end by this byte, and the others."""
        i, j = np.searchsorted(self.a_ends, end, "right"), np.searchsorted(self.b_ends, end, "right")
        return Open(self.a[:i], self.a_ends[:i], self.b[:j], self.b_ends[:j]), Open(self.a[i:], self.a_ends[i:], self.b[j:], self.b_ends[j:])


NOTHING = Open(*[np.empty(0, np.int64)] * 4)


class Groups(NamedTuple):
    """Closed groups: as text with a semicolon after each, the last token of either side in each, and the numbers of tokens."""
    text: bytes
    last: np.ndarray
    n_a: int
    n_b: int


class Fragment(NamedTuple):
    """``head`` runs to the first common end, ``tail`` starts after the last, ``closed`` has the groups between.

    Without a common end, ``closed`` is null and all tokens are in ``head``.
    """
    head: Open
    closed: Groups | None = None
    tail: Open = NOTHING


def align(tokens: Open) -> Fragment:
    """The fragment of a run of tokens."""
    common = np.intersect1d(tokens.a_ends, tokens.b_ends, assume_unique=True)
    if not len(common):
        return Fragment(tokens)
    head, rest = tokens.split(common[0])
    middle, tail = rest.split(common[-1])
    return Fragment(head, close(middle, common[1:]), tail)


@lru_cache(maxsize=1)
def _numerals() -> pa.Array:
    """Every token number up to 2^17 as text, three times: with a comma, a bar and a semicolon after it."""
    return pa.array([b"%d%c" % (i, mark) for i in range(1 << 17) for mark in b",|;"], pa.binary())


def _joined(texts: pa.Array, chosen: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The chosen binary values in a row, and where each of them starts and ends."""
    taken = texts.take(pa.array(chosen))
    return taken.buffers()[2].to_pybytes(), np.frombuffer(taken.buffers()[1], np.int32)


def close(tokens: Open, common: np.ndarray) -> Groups:
    """Groups that end at each of the ``common`` bytes, the last of which ends the tokens."""
    return _close(tokens, common)[0]


def _close(tokens: Open, common: np.ndarray) -> tuple[Groups, np.ndarray]:
    """As ``close``, with the place in the text where each group ends."""
    if not len(common):
        return Groups(b"", np.empty((2, 0), np.int32), 0, 0), np.empty(0, np.int32)
    last_a, last_b = np.searchsorted(tokens.a_ends, common), np.searchsorted(tokens.b_ends, common)
    a, b = tokens.a * 3, tokens.b * 3
    a[last_a] += 1
    b[last_b] += 2
    n_a, n_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    numerals = np.empty(len(a) + len(b), np.int64)
    numerals[np.arange(len(a)) + np.repeat(last_b + 1 - n_b, n_a)] = a
    numerals[np.arange(len(b)) + np.repeat(last_a + 1, n_b)] = b
    text, places = _joined(_numerals(), numerals)
    return Groups(text, np.stack([tokens.a[last_a], tokens.b[last_b]]).astype(np.int32), len(a), len(b)), places[last_a + last_b + 2]


def in_a_row(groups: Iterable[Groups]) -> Groups:
    """Closed groups that follow each other."""
    texts, last, n_a, n_b = zip(*groups)
    return Groups(b"".join(texts), np.concatenate(last, axis=1), sum(n_a), sum(n_b))


def join(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ones."""
    between = align((left.head if left.closed is None else left.tail) + right.head)
    if between.closed is None:
        return between if left.closed is None else left._replace(tail=between.head)
    groups = [between.closed] if left.closed is None else [left.closed, close(between.head, between.head.a_ends[-1:]), between.closed]
    if right.closed is not None:
        groups.append(right.closed)
    return Fragment(between.head if left.closed is None else left.head, in_a_row(groups), between.tail if right.closed is None else right.tail)


@lru_cache(maxsize=2)
def _processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level BPE vocabulary and a SentencePiece model with byte fallback; picklable, so that tasks need no file."""

    words: Vocabulary
    model: bytes

    @classmethod
    def load(cls, words_file: str, pieces_file: str) -> TokenizerPair:
        words = Vocabulary.load(words_file)
        with open(pieces_file, "rb") as file:
            # Names of special tokens in a text are plain text here.
            pair = cls(replace(words, digest=f"{words.digest} plain", special={}), file.read())
        # Worked out once here rather than in every task.
        _ = pair.piece_bytes, pair.piece_lengths, pair.word_lengths, pair.links
        return pair

    @cached_property
    def pieces(self) -> list[bytes]:
        """The bytes that each piece stands for; none for control pieces."""
        model = _processor(self.model)

        def stands_for(i: int) -> bytes:
            if model.is_byte(i):
                return bytes([int(model.id_to_piece(i)[3:5], 16)])
            return b"" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).replace(SPACE, " ").encode()

        return [stands_for(i) for i in range(model.vocab_size())]

    @cached_property
    def piece_bytes(self) -> pa.Array:
        return pa.array(self.pieces, pa.binary())

    @cached_property
    def piece_lengths(self) -> np.ndarray:
        return np.array([len(piece) for piece in self.pieces])

    @cached_property
    def word_lengths(self) -> np.ndarray:
        return self.words.byte_lengths()

    @cached_property
    def neighbours(self) -> set[str]:
        """All two characters that stand side by side in a piece."""
        texts = [piece.decode() for i, piece in enumerate(self.pieces) if not _processor(self.model).is_byte(i)]
        return {text[i:i + 2] for text in texts for i in range(len(text) - 1)}

    @cached_property
    def links(self) -> np.ndarray:
        """All links there can be, as ``a * len(pieces) + b``, ascending.

        Tokens that end together are one the end of the other, so there are
        fewer of them than bytes in both vocabularies, however large a corpus is.
        """
        by_bytes: dict[bytes, list[int]] = {}
        for i, piece in enumerate(self.pieces):
            by_bytes.setdefault(piece, []).append(i)
        by_bytes.pop(b"", None)
        ranks = self.words.ranks
        found = {(a, b) for token, a in ranks.items() for i in range(len(token)) for b in by_bytes.get(token[i:], ())}
        found |= {(ranks[piece[i:]], b) for piece, same in by_bytes.items() for i in range(len(piece)) if piece[i:] in ranks for b in same}
        return np.array(sorted(a * len(self.pieces) + b for a, b in found), np.int64)

    def splits_words(self, before: str, after: str) -> bool:
        """Whether the word tokenizer always starts a token between two characters."""
        return before.isalpha() and not after.isalpha()

    def splits_pieces(self, before: str, after: str) -> bool:
        """Whether no piece crosses two characters, nor would if a space stood between them."""
        return before != SPACE and before + after not in self.neighbours and (after == " " or " " + after not in self.neighbours)

    def encode_pieces(self, text: str) -> np.ndarray:
        """Pieces of a text that follows a border; the model puts a space before every text, which is taken off again."""
        model = _processor(self.model)
        if text == " ":
            return np.array([model.piece_to_id(SPACE)])
        if text.startswith(" "):
            return np.array(model.encode(text[1:]), np.int64)
        return np.array(model.encode(text)[1:], np.int64)

    def tokens(self, words_text: str, pieces_text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Token numbers of a part in both tokenizers; null if the pieces do not spell the text."""
        b = self.encode_pieces(pieces_text)
        if _joined(self.piece_bytes, b)[0] != pieces_text.encode():
            return None
        return self.words.ids(words_text).astype(np.int64), b

    def open(self, a: np.ndarray, b: np.ndarray, a_start: int = 0, b_start: int = 0) -> Open:
        """Tokens that follow each other from these bytes on."""
        return Open(a, a_start + np.cumsum(self.word_lengths[a]), b, b_start + np.cumsum(self.piece_lengths[b]))

    def fragment(self, words_text: str, words_start: int, pieces_text: str, pieces_start: int) -> Fragment | None:
        """The fragment of a part; null if the pieces do not spell the text."""
        found = self.tokens(words_text, pieces_text)
        return None if found is None else align(self.open(*found, words_start, pieces_start))

    def whole_texts(self, texts: list[str | None]) -> pa.Array:
        """``ALIGNED`` of texts that are encoded in one part each.

        They are aligned in one go, as if they followed each other: both tokenizers end with every text.
        """
        found = [self.tokens(f" {text}", f" {text}") if text else None for text in texts]
        found = [(NOTHING.a, NOTHING.b) if f is None else f for f in found]
        n_a, n_b = np.array([[len(a), len(b)] for a, b in found], np.int64).reshape(-1, 2).T
        tokens = self.open(np.concatenate([NOTHING.a, *(a for a, _ in found)]), np.concatenate([NOTHING.b, *(b for _, b in found)]))
        common = np.intersect1d(tokens.a_ends, tokens.b_ends, assume_unique=True)
        groups, places = _close(tokens, common)
        ends = np.append(0, tokens.a_ends)[np.cumsum(n_a)]
        closed = np.append(0, np.searchsorted(common, ends, "right")).astype(np.int32)
        text_ends = np.append(0, places)[closed].astype(np.int32)
        written = pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(text_ends), pa.py_buffer(groups.text)])
        return pa.StructArray.from_arrays([pa.array(n_a), pa.array(n_b), pc.utf8_rtrim(written, ";"), pa.ListArray.from_arrays(closed, self.places(groups))],
                                          fields=list(ALIGNED))

    def places(self, groups: Groups) -> pa.Array:
        """The place in ``links`` of the two tokens that end each group."""
        a, b = groups.last.astype(np.int64)
        return pa.array(np.searchsorted(self.links, a * len(self.pieces) + b).astype(np.int32))


def parts(text: str, pair: TokenizerPair, size: int) -> list[tuple[str, int, str, int]]:
    """A space and the text in parts of about ``size`` characters: for each tokenizer the text and its first byte.

    Each is cut where the tokenizer starts a token in any case; a stretch without such a place stays whole.
    """
    text = f" {text}"

    def cut(is_border: Callable[[str, str], bool]) -> tuple[list[str], list[int]]:
        borders = [0]
        for wanted in range(size, len(text), size):
            borders.append(next((i for i in range(max(wanted, borders[-1]), len(text)) if is_border(text[i - 1], text[i])), len(text)))
        found = [text[i:j] for i, j in zip(borders, [*borders[1:], len(text)])]
        return found, np.cumsum([0, *(len(f.encode()) for f in found[:-1])]).tolist()

    return list(zip(*cut(pair.splits_words), *cut(pair.splits_pieces)))


def aligned_tokens(docs: DataFrame, pair: TokenizerPair, part: int = PART, fan: int = FAN) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_a, n_b, groups, links``.

    ``groups`` is a text like ``a1,a2|b1;a3|b2,b3`` of token numbers; ``links`` has,
    for each group, the place in ``pair.links`` of the two tokens that end it.
    A null or empty text, and one that the pieces do not spell (because the
    model replaces a character), has no tokens.  Repeated rows are aligned each
    on their own.  Texts of more than ``part`` characters are encoded in parts.
    """
    def finished(found: Fragment | None) -> dict:
        if found is None:
            return {"n_a": 0, "n_b": 0, "groups": "", "links": []}
        groups = in_a_row([close(found.head, found.head.a_ends[-1:]), found.closed])
        return {"n_a": groups.n_a, "n_b": groups.n_b, "groups": groups.text[:-1].decode(), "links": pair.places(groups).to_numpy()}

    def whole(texts: pa.Array) -> pa.Array:
        listed = texts.to_pylist()  # a few at a time, as tokens take much more memory than their text
        return pa.concat_arrays([pair.whole_texts(listed[i:i + 64]) for i in range(0, max(1, len(listed)), 64)])

    def cut(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(PART_FIELDS, found)) for found in parts(text, pair, part)] for text in texts.to_pylist()], pa.list_(TEXT_PART))

    def encode(*columns: pa.Array) -> pa.Array:
        return pa.array([pickle.dumps(pair.fragment(*found)) for found in zip(*(c.to_pylist() for c in columns))], pa.binary())

    def joined(fragments: list[bytes]) -> Fragment | None:
        loaded = [pickle.loads(f) for f in fragments]
        return None if any(f is None for f in loaded) else reduce(join, loaded)

    def join_neighbours(groups: pa.Array) -> pa.Array:
        return pa.array([pickle.dumps(joined(fragments)) for fragments in groups.to_pylist()], pa.binary())

    def join_all(groups: pa.Array) -> pa.Array:
        return pa.array([finished(joined(fragments)) for fragments in groups.to_pylist()], ALIGNED)

    def apply(function: Callable[..., pa.Array], kind: str, *columns: str) -> Column:
        return F.arrow_udf(function, kind).asNondeterministic()(*columns)

    is_long = F.coalesce(F.length("text"), F.lit(0)) > part
    short = docs.where(~is_long).select("doc_id", apply(whole, ALIGNED_DDL, "text").alias("found"))
    longest = docs.agg(F.max(F.length("text"))).first()[0] or 0
    if longest <= part:
        return short.select("doc_id", "found.*")
    long = docs.where(is_long).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    cuts = long.select("row", "doc_id", F.posexplode(apply(cut, PARTS_DDL, "text")).alias("part", "p"))
    fragments = cuts.select("row", "doc_id", "part", "p.*").repartition("row", "part").select(
        "row", "doc_id", "part", apply(encode, "binary", *PART_FIELDS).alias("fragment"))
    in_order = F.array_sort(F.collect_list(F.struct("part", "fragment"))).getField("fragment").alias("fragments")
    count = -(-(longest + 1) // part)
    while count > fan:
        neighbours = fragments.groupBy("row", "doc_id", F.floor(F.col("part") / fan).alias("part")).agg(in_order)
        fragments = neighbours.select("row", "doc_id", "part", apply(join_neighbours, "binary", "fragments").alias("fragment"))
        count = -(-count // fan)
    long_found = fragments.groupBy("row", "doc_id").agg(in_order).select("doc_id", apply(join_all, ALIGNED_DDL, "fragments").alias("found"))
    return short.unionByName(long_found).select("doc_id", "found.*")


def link_counts(aligned: DataFrame, pair: TokenizerPair) -> np.ndarray:
    """How often each of ``pair.links`` occurs in the ``links`` of all rows; at most one row for each reaches the driver."""
    size = len(pair.links)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += np.bincount(batch["links"].flatten().to_numpy(), minlength=size)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(counts[found])], names=["link", "count"])

    found = aligned.select("links").mapInArrow(count, "link int, count bigint").groupBy("link").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[found["link"].to_numpy()] = found["count"].to_numpy()
    return counts


def with_link_strength(aligned: DataFrame, pair: TokenizerPair) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` per row.

    A link counts as often as it occurs in the whole table; ``n_best`` are the
    links that count the most for their second token, ``count_sum`` adds up the
    counts of all links.  ``aligned`` is read twice, so it should be stored.
    """
    counts = link_counts(aligned, pair)
    second = pair.links % len(pair.pieces)
    most = np.zeros(len(pair.pieces), np.int64)
    np.maximum.at(most, second, counts)
    best = (counts == most[second]).astype(np.int64)

    def judge(links: pa.Array) -> pa.Array:
        ends, flat = np.append(0, np.cumsum(pc.list_value_length(links).to_numpy())), links.flatten().to_numpy()
        sums = [np.diff(np.append(0, np.cumsum(values[flat]))[ends]) for values in (best, counts)]
        return pa.StructArray.from_arrays([pa.array(s) for s in sums], names=["n_best", "count_sum"])

    found = F.arrow_udf(judge, "struct<n_best: bigint, count_sum: bigint>").asNondeterministic()("links")
    return aligned.select("*", found.alias("_strength")).select(*aligned.columns, "_strength.*")
