"""Removal of passages that occur earlier in the corpus, byte by byte.

A byte goes if it lies in a string of 100 bytes that also starts earlier.  To
find such strings without sorting the whole corpus at one place, every string
of 100 bytes is filed under an anchor: the 32-byte piece in it with the
smallest hash.  Equal strings have equal anchors.  Neighbouring strings mostly
share their anchor, so a text is filed as short stretches.  Stretches that are
equal as a whole are settled by their hash; where stretches under one anchor
differ, a suffix array of their bytes shows which strings they have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.hashing import substring_hashes
from rillet.llm.suffixes import leading_words, shares_prefix, sort_suffixes
from rillet.llm.tables import stored

LENGTH = 100
ANCHOR = 32
GROUP_BYTES = 1_000_000

#: Where a stretch starts; as bytes, places sort by document and position.
PLACE = np.dtype([("id", ">u8"), ("crc", ">u4"), ("start", ">u4")])
_NO_ID = (1 << 63) - 1


def anchor_stretches(data: np.ndarray, length: int = LENGTH, anchor: int = ANCHOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of each stretch of strings with one anchor, and the anchor's position."""
    count = len(data) - length + 1
    if count <= 0:
        return (np.empty(0, np.int64),) * 3
    grams = np.arange(len(data) - anchor + 1)
    # The low half holds the position, so that of equal pieces the last one wins and can be found again.
    half = np.uint64((1 << 32) - 1)
    least = (substring_hashes(data, grams, grams + anchor) & ~half) | (half - grams.astype(np.uint64))
    width, size = length - anchor + 1, 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < width:
        least = np.minimum(least[:size - width], least[width - size:])
    position = (half - (least & half)).astype(np.int64)
    first = np.flatnonzero(np.append(True, position[1:] != position[:-1]))
    return first, np.append(first[1:], count) - 1, position[first]


def file_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``anchor, stretch, count, places``; equal stretches share a row, up to 250,000 at a time."""
    anchors, hashes, counts, places, waiting = [], [], [], [], 0

    def rows() -> pa.RecordBatch:
        anchor, stretch, count = (np.concatenate(p) for p in (anchors, hashes, counts))
        place = np.concatenate(places).astype(PLACE)  # concatenate() falls back to native byte order
        order = np.lexsort((place["start"], place["crc"], place["id"], stretch, anchor))
        anchor, stretch = anchor[order], stretch[order]
        new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (stretch[1:] != stretch[:-1]))[:len(order)])
        borders = (np.append(new, len(order)) * PLACE.itemsize).astype(np.int32)
        held = pa.Array.from_buffers(pa.binary(), len(new), [None, pa.py_buffer(borders), pa.py_buffer(place[order].tobytes())])
        return pa.RecordBatch.from_arrays(
            [pa.array(anchor[new].view(np.int64)), pa.array(stretch[new].view(np.int64)), pa.array(count[order][new]), held],
            names=["anchor", "stretch", "count", "places"])

    for batch in batches:
        for number, crc, text in zip(batch["id"].to_pylist(), batch["crc"].to_pylist(), batch["text"]):
            data = np.frombuffer(text.as_py().encode("utf-8", "surrogatepass"), np.uint8)
            first, last, position = anchor_stretches(data)
            if not len(first):
                continue
            place = np.empty(len(first), PLACE)
            place["id"], place["crc"], place["start"] = number + (1 << 63), crc, first
            anchors.append(substring_hashes(data, position, position + ANCHOR))
            hashes.append(substring_hashes(data, first, last + LENGTH))
            counts.append((last - first + 1).astype(np.int32))
            places.append(place)
            waiting += len(first)
            if waiting > 250_000:
                yield rows()
                anchors, hashes, counts, places, waiting = [], [], [], [], 0
    if waiting:
        yield rows()


def _place_columns(place: np.ndarray) -> list[pa.Array]:
    number = (place["id"].astype(np.uint64) ^ np.uint64(1 << 63)).view(np.int64)
    return [pa.array(number), pa.array(place["crc"].astype(np.int64)), pa.array(place["start"].astype(np.int64))]


def known_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans ``id, crc, start, end`` of stretches that occur as a whole at an earlier place."""
    for batch in batches:
        held = batch["places"].to_pylist()
        place = np.frombuffer(b"".join(held), PLACE)
        times = np.fromiter(map(len, held), np.int64, len(held)) // PLACE.itemsize
        first = np.repeat(np.frombuffer(b"".join(batch["first"].to_pylist()), PLACE), times)
        later = place != first
        columns = _place_columns(place[later])
        ends = columns[2].to_numpy() + np.repeat(batch["count"].to_numpy(), times)[later] + LENGTH - 1
        yield pa.RecordBatch.from_arrays([*columns, pa.array(ends)], names=["id", "crc", "start", "end"])


def open_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first place of each stretch whose anchor also has other stretches."""
    for batch in batches:
        columns = _place_columns(np.frombuffer(b"".join(batch["first"].to_pylist()), PLACE))
        yield pa.RecordBatch.from_arrays([*columns, batch["count"], batch["anchor"]], names=["id", "crc", "start", "count", "anchor"])


def earlier_strings(table: pa.Table) -> pa.Table:
    """Spans of the strings in the given stretches that start earlier in another one."""
    pieces = table["bytes"].to_pylist()
    count = table["count"].to_numpy().astype(np.int64)
    data = np.frombuffer(b"\xff".join(pieces) + b"\xff", np.uint8)  # no UTF-8 text holds this byte
    begins = np.cumsum([0, *(len(p) + 1 for p in pieces[:-1])])
    owner = np.repeat(np.arange(len(pieces)), count)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    at = begins[owner] + within
    wanted = np.zeros(len(data), bool)
    wanted[at] = True
    order = sort_suffixes(data, wanted, LENGTH)
    string = np.empty(len(data), np.int32)
    string[at] = np.arange(len(at))
    ids, crcs, starts = (table[c].to_numpy() for c in ("id", "crc", "start"))
    age = np.empty(len(at), np.int64)
    age[np.lexsort((starts[owner] + within, crcs[owner], ids[owner]))] = np.arange(len(at))
    sorted_strings = string[order]
    groups = np.flatnonzero(~shares_prefix(leading_words(data), order, LENGTH))
    oldest = np.repeat(np.minimum.reduceat(age[sorted_strings], groups), np.diff(np.append(groups, len(order))))
    repeated = np.sort(sorted_strings[age[sorted_strings] > oldest])
    # Neighbouring strings of one stretch become one span.
    new = np.append(True, (np.diff(repeated) != 1) | (np.diff(owner[repeated]) != 0))[:len(repeated)]
    first, last = repeated[new], repeated[np.append(new[1:], True)[:len(repeated)]]
    own = owner[first]
    return pa.table({"id": ids[own], "crc": crcs[own], "start": starts[own] + within[first], "end": starts[own] + within[last] + LENGTH})


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Spans as disjoint runs in ascending order; touching spans become one."""
    runs: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return [tuple(run) for run in runs]


def repeated_spans(docs: DataFrame, group_bytes: int = GROUP_BYTES) -> tuple[DataFrame, DataFrame]:
    """The keyed documents ``(id, crc, doc, text)`` and, per document with repeats, its ``spans``.

    A string is earlier if its document has the smaller ``doc_id``, or within a
    document if it starts earlier.  A null id counts as the largest; among
    documents with one id, the smaller checksum of the text comes first, and
    rows that repeat both are the same document.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("id"), F.crc32(text.cast("binary")).alias("crc"),
                        F.struct("*").alias("doc"))
    texts = keyed.select("id", "crc", F.coalesce("doc.text", F.lit("")).alias("text"))
    filed = texts.mapInArrow(file_stretches, "anchor bigint, stretch bigint, count int, places binary")
    anchor, stretch = Window.partitionBy("anchor"), Window.partitionBy("anchor", "stretch")
    shared = stored(filed.select(
        "*", F.min(F.substring("places", 1, PLACE.itemsize)).over(stretch).alias("first"),
        (F.min("stretch").over(anchor) != F.max("stretch").over(anchor)).alias("differs"),
        F.count("*").over(anchor).alias("rows")).where(f"rows > 1 or length(places) > {PLACE.itemsize}").drop("rows"), "shared-stretches")

    whole = shared.select("count", "places", "first").mapInArrow(known_repeats, "id bigint, crc bigint, start bigint, end bigint")
    opened = shared.where(F.col("differs") & (F.substring("places", 1, PLACE.itemsize) == F.col("first"))).dropDuplicates(
        ["anchor", "stretch"]).select("anchor", "count", "first").mapInArrow(
        open_stretches, "id bigint, crc bigint, start bigint, count int, anchor bigint")
    groups = shared.where("differs").count() * (LENGTH + 40) // group_bytes + 1
    asked = opened.groupBy("id", "crc").agg(F.collect_list(F.struct("anchor", "start", "count")).alias("asked"))
    encoded = F.col("text").cast("binary")
    cut = texts.dropDuplicates(["id", "crc"]).join(asked, ["id", "crc"]).select("id", "crc", encoded.alias("text"), F.explode("asked").alias("a")).select(
        "id", "crc", "a.start", "a.count", F.pmod("a.anchor", F.lit(groups)).alias("group"),
        F.substring("text", F.col("a.start").cast("int") + 1, F.col("a.count") + LENGTH - 1).alias("bytes"))
    parts = cut.groupBy("group").applyInArrow(earlier_strings, "id bigint, crc bigint, start bigint, end bigint")
    spans = whole.unionByName(parts).groupBy("id", "crc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return keyed, spans


def whole_characters(data: bytes, start: int, end: int) -> tuple[int, int]:
    """The span widened to whole UTF-8 characters."""
    while start and data[start] & 0xC0 == 0x80:
        start -= 1
    while end < len(data) and data[end] & 0xC0 == 0x80:
        end += 1
    return start, end


def remove_repeats(docs: DataFrame, characters: bool = False, **options) -> DataFrame:
    """Per row of ``docs``: ``doc`` (its columns), ``n_bytes``, ``spans`` (removed byte runs) and ``kept`` (the other bytes).

    With ``characters``, a character that is cut in part goes as a whole, so that ``kept`` is text.
    """
    keyed, spans = repeated_spans(docs, **options)

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        sizes, runs, kept = [], [], []
        for text, found in zip(texts.to_pylist(), spans.to_pylist()):
            data, run = (text or "").encode("utf-8", "surrogatepass"), merged(found)
            if characters:
                run = merged([dict(zip(("start", "end"), whole_characters(data, *span))) for span in run])
            borders = [0, *(b for pair in run for b in pair), len(data)]
            sizes.append(len(data))
            runs.append([{"start": s, "end": e} for s, e in run])
            kept.append(b"".join(data[s:e] for s, e in zip(borders[::2], borders[1::2])))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(runs, kind), pa.array(kept, pa.binary())],
                                          names=["n_bytes", "spans", "kept"])

    result = F.arrow_udf(cut, "struct<n_bytes: bigint, spans: array<struct<start: bigint, end: bigint>>, kept: binary>").asNondeterministic()
    return keyed.join(spans, ["id", "crc"], "left").select("doc", result("doc.text", "spans").alias("r")).select("doc", "r.*")


def without_repeats(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; a character that is cut in part goes as a whole.

    Documents of which nothing is left are dropped; a null text stays null.
    """
    cut = remove_repeats(docs, characters=True, **options).where("n_bytes = 0 or length(kept) > 0")
    text = F.when(F.size("spans") > 0, F.col("kept").cast("string")).otherwise(F.col("doc.text"))
    return cut.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")
