"""Packing documents into token sequences of fixed capacity with few sequences.

Documents are dealt into groups; each group is packed by best-fit decreasing.
Lower bounds from dual-feasible functions certify how few sequences a group can
need.  Groups above their bound, and the emptiest sequence of every other
group, give their documents back; these are dealt anew into fewer groups and
packed again, until a single group is left.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.tables import stored
from rillet.llm.vocabulary import Vocabulary

CAPACITY = 2048
GROUP_SIZE = 10_000

PIECE = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
PLACED = "row_id bigint, length bigint, sequence_id bigint, offset bigint, settled boolean"


def cut_points(length: int, capacity: int) -> list[int]:
    """Where the pieces of a document start; only the first piece may be shorter than the capacity."""
    first = (length - 1) % capacity + 1
    return [0, *range(first, length, capacity)]


def token_pieces(docs: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY, end_id: int = 0,
                 keep_ids: bool = False) -> DataFrame:
    """Per piece of each document: ``doc_id, piece, start, length, ids_crc32`` and, if wanted, ``ids``.

    A document is the token ids of its whole text and ``end_id``; a null text
    counts as empty.  Only documents above the capacity are cut.
    """
    fields = [*PIECE, *([pa.field("ids", pa.list_(pa.int32()))] if keep_ids else [])]

    def encode(texts: pa.Array) -> pa.Array:
        pieces, offsets = [], [0]
        for text in texts.to_pylist():
            ids = np.append(vocabulary.ids(text), np.uint32(end_id)).astype("<u4")
            starts = cut_points(len(ids), capacity)
            for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                part = ids[start:end]
                pieces.append((piece, start, end - start, zlib.crc32(part.tobytes()), *([part.astype(np.int32)] if keep_ids else [])))
            offsets.append(len(pieces))
        columns = [pa.array([p[i] for p in pieces], field.type) for i, field in enumerate(fields)]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, fields=fields))

    kind = "piece: int, start: bigint, length: bigint, ids_crc32: bigint" + (", ids: array<int>" if keep_ids else "")
    pieces = F.arrow_udf(encode, f"array<struct<{kind}>>").asNondeterministic()("text")
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.inline(pieces))


def best_fit_decreasing(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's sequence, numbered from 0, and its offset there.

    The longest piece goes first, always into the fullest sequence with room
    for it.  Sequences wait in one list per amount of free space.
    """
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces, used = 0, 0  # bit r of spaces: some sequence has r tokens free
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fits = spaces >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            number = waiting[free].pop()
            if not waiting[free]:
                spaces ^= 1 << free
        else:
            free, number, used = capacity, used, used + 1
        sequence[i], offset[i] = number, capacity - free
        free -= length
        if free:
            waiting[free].append(number)
            spaces |= 1 << free
    return sequence, offset


def fewest_sequences(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """A proven lower bound on the number of sequences, the best of two families of dual-feasible functions.

    Such a function maps lengths so that no full sequence ever exceeds 1; the
    sum of the mapped lengths then cannot exceed the number of sequences.  The
    first family rounds pieces over ``capacity - t`` up to 1 and those under
    ``t`` down to 0; the second rounds to multiples of ``1 / k``.
    """
    times = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    count, total = np.append(0, np.cumsum(times)), np.append(0, np.cumsum(times * size))
    t = np.arange(capacity // 2 + 1)
    large = count[-1] - count[capacity - t + 1]
    middle = total[capacity - t + 1] - total[t]
    best = -(-(large * capacity + middle) // capacity).max()
    for k in range(1, 40):
        whole, rest = np.divmod((k + 1) * size, capacity)
        mapped = np.where(rest == 0, k * size, whole * capacity)
        best = max(best, -(-(times * mapped).sum() // (k * capacity)))
    return int(best)


def pack_group(lengths: np.ndarray, capacity: int, last: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence, offset and whether the place is settled, for the pieces of one group.

    Unless it is the ``last``, a group gives back its emptiest sequences: one,
    and as many more as hold the free space of the sequences above the bound,
    but no more than a quarter, so that each turn has fewer pieces to place.
    """
    sequence, offset = best_fit_decreasing(lengths, capacity)
    if last:
        return sequence, offset, np.ones(len(lengths), bool)
    free = capacity - np.bincount(sequence, lengths).astype(np.int64)
    above = len(free) - fewest_sequences(lengths, capacity)
    emptiest = np.argsort(-free, kind="stable")
    needed = int(np.searchsorted(np.cumsum(free[emptiest]), above * capacity)) if above else 0
    given = emptiest[:1 + min(needed, len(free) // 4)]
    return sequence, offset, ~np.isin(sequence, given)


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_size: int = GROUP_SIZE) -> DataFrame:
    """``pieces``, all columns kept, with ``sequence_id`` and ``offset``; sequences are filled without gaps from offset 0.

    Every row is packed on its own, repeated rows too; no rows give no rows.
    Only lengths are dealt to groups; the other columns are joined at the end.
    """
    whole = stored(pieces.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("piece")), "pieces")
    waiting, done, turn = whole.select("row_id", F.col("piece.length").alias("length")), None, 0
    while True:
        groups = -(-waiting.count() // group_size) or 1
        base, last = turn << 56, groups == 1

        def place(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
            sequence, offset, settled = pack_group(rows["length"].to_numpy(), capacity, last)
            return rows[["row_id", "length"]].assign(sequence_id=base + (key[0] << 24) + sequence, offset=offset, settled=settled)

        dealt = waiting.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
        placed = stored(dealt.groupBy("group").applyInPandas(place, PLACED), "packed")
        settled = placed.where("settled").select("row_id", "sequence_id", "offset")
        done = settled if done is None else done.unionByName(settled)
        if last:
            return whole.join(done, "row_id").select("piece.*", "sequence_id", "offset")
        waiting, turn = placed.where("not settled").select("row_id", "length"), turn + 1
