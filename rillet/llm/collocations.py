"""Phrases whose words occur together more often than chance would have it.

Texts are cut into overlapping chunks where their own words say so: a new chunk
starts at every trigger word, told by its hash, so that copied passages give equal
chunks wherever they stand.  Equal chunks are counted once with their frequency.
A phrase that lies in the overlap of two chunks belongs to the second one.

Phrases are counted length by length.  A phrase can only be frequent if both
its shorter ends are, and a bitmap of fixed size tells the tasks which those
may be.  It lets some others through, more of them as the corpus grows; that
costs time but changes no result, as all counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.hashing import substring_hashes
from rillet.llm.tables import stored

UNKNOWN_LANGUAGE = "und"
#: Upper-case ASCII letters become lower case, punctuation and line breaks end a piece, tabs are spaces.
_PIECE_END, _FOLDED = b".,;:!?\n\x0b\x0c\r", bytes(range(65, 91))
_BYTES = bytes.maketrans(_PIECE_END + _FOLDED + b"\t", b"\n" * len(_PIECE_END) + _FOLDED.lower() + b" ")
#: One word in so many is a trigger.
TRIGGER = 16
#: The bitmap has 64 bits in each of so many slots: 16 MB.
SLOTS = 1 << 21
#: Bytes of chunks in which a task counts phrases at once.
BYTES_AT_ONCE = 8_000_000


def _word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs without a space or line feed."""
    inside = np.concatenate(([False], (data != 32) & (data != 10), [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def chunks(text: str | None, overlap: int) -> list[tuple[bytes, int]]:
    """The text's chunks, each with the number of its last words that belong to the next chunk.

    Words of a chunk are separated by one space.
    """
    data = b"\n".join(b" ".join(piece.split()) for piece in (text or "").encode("utf-8", "surrogatepass").translate(_BYTES).split(b"\n"))
    letters = np.frombuffer(data, np.uint8)
    starts, ends = _word_spans(letters)
    if not len(starts):
        return []
    new_piece = np.append(True, letters[starts[1:] - 1] == 10)
    first = np.flatnonzero(new_piece | (substring_hashes(letters, starts, ends) % np.uint64(TRIGGER) == 0))
    piece_end = np.append(np.flatnonzero(new_piece)[1:], len(starts))[np.cumsum(new_piece)[first] - 1]
    following = np.append(first[1:], len(starts))
    last = np.minimum(following + overlap, piece_end)
    return [(data[a:b], tail) for a, b, tail in zip(starts[first].tolist(), ends[last - 1].tolist(), (last - following).tolist())]


def chunk_dictionary(docs: DataFrame, overlap: int) -> DataFrame:
    """The distinct chunks of all texts: ``lang, chunk, tail, times``."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [chunks(text, overlap) for text in batch["text"].to_pylist()]
            langs = batch["lang"].take(pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found])))
            flat = [chunk for f in found for chunk in f]
            yield pa.RecordBatch.from_arrays([langs, pa.array([c for c, _ in flat], pa.binary()), pa.array([t for _, t in flat], pa.int32())],
                                             names=["lang", "chunk", "tail"])

    named = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    return named.mapInArrow(parse, "lang string, chunk binary, tail int").groupBy("lang", "chunk", "tail").agg(F.count("*").alias("times"))


def _phrase_hashes(langs: pa.Array, place: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each ``data[start:end]`` together with the language of row ``place``."""
    names = langs.dictionary_encode()
    seeds = np.array([int.from_bytes(n.encode()[-7:], "big") * 2 + 1 for n in names.dictionary.to_pylist()], np.uint64)
    return substring_hashes(data, starts, ends) * seeds[names.indices.to_numpy()[place]]


def count_phrases(table: pa.Table, size: int, bitmap: np.ndarray | None) -> pa.RecordBatch:
    """``lang, phrase, count`` for phrases of ``size`` words in the chunks ``lang, chunk, tail, times``.

    With a ``bitmap``, only phrases whose two shorter ends are in it count.
    """
    langs, tail, times = table["lang"].combine_chunks(), table["tail"].to_numpy(), table["times"].to_numpy()
    text = b" ".join([*table["chunk"].to_pylist(), b""])
    data = np.frombuffer(text, np.uint8)
    ends = np.flatnonzero(data == 32)
    starts = np.append(0, ends + 1)
    chunk_ends = np.cumsum(pc.binary_length(table["chunk"]).to_numpy() + 1)
    chunk = np.searchsorted(chunk_ends, ends)
    left = np.append(np.flatnonzero(np.diff(chunk)) + 1, len(ends))[chunk] - np.arange(len(ends))  # words to the end of the chunk
    first = np.flatnonzero((left >= size) & (left > tail[chunk]))
    if bitmap is not None:
        shorter = np.flatnonzero(left >= size - 1)
        hashes = _phrase_hashes(langs, chunk[shorter], data, starts[shorter], ends[shorter + size - 2])
        known = np.zeros(len(ends), bool)
        known[shorter] = (bitmap[_slot(hashes)] >> (hashes & np.uint64(63))) & np.uint64(1)
        first = first[known[first] & known[first + 1]]

    # Equal words get one number, then equal phrases of 1, 2, 3, ... words: exact, without hashes.
    offsets = pa.py_buffer(starts.astype(np.int32))
    words = pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(text)]).dictionary_encode()
    word, kinds = words.indices.to_numpy().astype(np.int64), len(words.dictionary)
    number, shown = langs.dictionary_encode().indices.to_numpy()[chunk[first]].astype(np.int64), first
    for i in range(size):
        _, one, number = np.unique(number * kinds + word[first + i], return_index=True, return_inverse=True)
        shown = first[one]
    counts = np.zeros(len(shown), np.int64)
    np.add.at(counts, number, times[chunk[first]])
    phrases = [text[a:b] for a, b in zip(starts[shown].tolist(), ends[shown + size - 1].tolist())]
    return pa.RecordBatch.from_arrays([langs.take(pa.array(chunk[shown])), pa.array(phrases, pa.binary()), pa.array(counts)],
                                      names=["lang", "phrase", "count"])


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(40)) % np.uint64(SLOTS)


def phrase_bitmap(phrases: DataFrame) -> np.ndarray:
    """One bit for the hash of every phrase ``lang, phrase``; at most ``SLOTS`` rows reach the driver."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ends = np.cumsum(pc.binary_length(batch["phrase"]).to_numpy())
            data = np.frombuffer(b"".join(batch["phrase"].to_pylist()), np.uint8)
            hashes = _phrase_hashes(batch["lang"], np.arange(len(ends)), data, np.append(0, ends[:-1]), ends)
            bits = np.uint64(1) << (hashes & np.uint64(63))
            yield pa.RecordBatch.from_arrays([pa.array(_slot(hashes).astype(np.int32)), pa.array(bits.view(np.int64))], names=["slot", "bits"])

    marked = phrases.select("lang", "phrase").mapInArrow(mark, "slot int, bits bigint").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(SLOTS, np.uint64)
    bitmap[marked["slot"].to_numpy()] = marked["bits"].to_numpy().view(np.uint64)
    return bitmap


def frequent_phrases(dictionary: DataFrame, size: int, least: int, shorter: DataFrame | None) -> DataFrame:
    """``lang, phrase, count`` of the phrases of ``size`` words that occur ``least`` times; ``shorter`` has those of one word less."""
    bitmap = None if shorter is None else phrase_bitmap(shorter)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            waiting.append(batch)
            held += batch["chunk"].nbytes
            if held > BYTES_AT_ONCE:
                yield count_phrases(pa.Table.from_batches(waiting), size, bitmap)
                waiting, held = [], 0
        if held:
            yield count_phrases(pa.Table.from_batches(waiting), size, bitmap)

    counted = dictionary.mapInArrow(count, "lang string, phrase binary, count bigint")
    return counted.groupBy("lang", "phrase").agg(F.sum("count").alias("count")).where(F.col("count") >= least)


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, absorbed: int = 50, top: int | None = 2000) -> DataFrame:
    """Ranked phrases of 2 to ``longest`` words per language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, which must occur ``least`` times, and ``n`` all
    words of the language.  Cutting the phrase in two gives the counts ``l`` and
    ``r`` of its parts and the score ``floor(1000000 * a * a / (l * r))``; the cut
    with the lowest score counts, of equal ones the first.  A phrase is left
    out if a longer one that contains it has at least ``absorbed`` percent of its
    count.  The ``top`` phrases of each language are kept, all of them with null.

    Letters A-Z count as lower case; phrases never cross punctuation or a line
    break.  A null text is empty, a null language is ``und``.  Repeated rows count
    each time, and a table without words gives no rows.
    """
    dictionary = stored(chunk_dictionary(docs, longest - 1), "phrase-chunks")
    words = stored(frequent_phrases(dictionary, 1, 1, None), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    by_size = [words.where(F.col("count") >= least)]
    for size in range(2, longest + 1):
        by_size.append(stored(frequent_phrases(dictionary, size, least, by_size[-1]), "phrase-counts"))
    known = reduce(DataFrame.unionByName, [found.withColumn("size", F.lit(i + 1)) for i, found in enumerate(by_size)]).withColumn(
        "phrase", F.col("phrase").cast("string"))
    candidates = known.where("size > 1")

    word = F.split("phrase", " ")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.col("size") - length + 1), lambda start: F.array_join(F.slice(word, start, length), " "))))
    containing = candidates.where("size > 2").select("lang", F.explode(inner).alias("phrase"), F.col("count").alias("longer"))
    most = containing.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = candidates.join(most, ["lang", "phrase"], "left").where(F.expr(f"longer is null or 100 * longer < {int(absorbed)} * count"))

    cut = kept.select("lang", "phrase", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    parts = cut.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    left, right = (known.select("lang", F.col("phrase").alias(part), F.col("count").alias(name)) for part, name in (("first", "l"), ("rest", "r")))
    exact = {name: f"cast({name} as decimal(16, 0))" for name in "alr"}
    scored = parts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn(
        "score", F.expr(f"(1000000 * ({exact['a']} * {exact['a']})) div ({exact['l']} * {exact['r']})"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(order).cast("bigint"))
    wanted = ranked if top is None else ranked.where(F.col("rank") <= int(top))
    return wanted.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
