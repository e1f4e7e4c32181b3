"""Near-duplicate embeddings by nearest-neighbour descent.

Equal vectors are compared once.  Each vector keeps lists of near neighbours.
The first lists come from vectors on the same side of random planes; then,
round by round, the neighbours of each vector are compared with each other,
because a neighbour's neighbour is likely to be a neighbour.  A list that fills
up with links is enlarged by the nearest vectors that no link leads to yet, so
a crowd of close copies never hides another one.  Every link found joins two
groups for good, and links are finally counted over each whole group.  A random
sample is compared with all vectors to audit the recall; if it is too low,
further planes are drawn, and in the end all vectors of a label are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.components import connected_components
from rillet.llm.tables import stored

COSINE = 0.98
LIST_SIZE = 16
BLOCK = 2_000
PART_ROWS = 20_000
AUDITED = 2_000
#: The audit judges vectors with at most so many links apart from those with more.
FEW_LINKS = 10
RECALL = 0.99
PAIR = "a bigint, b bigint, cosine double"


def unit_vector(vector: Column) -> Column:
    """The vector scaled to length 1 as bytes of doubles; null if it is null, empty, zero or not finite throughout."""
    def scale(vectors: pa.Array) -> pa.Array:
        units: list[bytes | None] = []
        for values in vectors.to_pylist():
            unit = np.array([] if values is None else values, float)
            largest = np.abs(unit).max(initial=0)
            if not np.isfinite(unit).all() or not largest:
                units.append(None)
                continue
            unit = unit / largest  # very large and very small components would not survive being squared
            units.append((unit / np.linalg.norm(unit)).tobytes())
        return pa.array(units, pa.binary())

    return F.arrow_udf(scale, "binary").asNondeterministic()(vector)


def _matrix(units: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(units)).reshape(len(units), -1)


def plane_buckets(vectors: DataFrame, cosine: float, seed: int) -> DataFrame:
    """``(group, node)`` once per table of planes: the vectors of a group lie on the same sides.

    There are about eight vectors per group if they are spread evenly, and
    enough tables for a pair at the threshold to share a group with a
    probability of 0.998.
    """
    planes = max(4, math.ceil(math.log2(vectors.count() + 1)) - 3)
    together = (1 - math.acos(cosine) / math.pi) ** planes
    tables = math.ceil(math.log(0.002) / math.log(1 - together))

    def sides(units: pa.Array) -> pa.Array:
        codes = []
        for unit in units.to_pylist():
            vector = np.frombuffer(unit)
            if len(vector) not in drawn:
                drawn[len(vector)] = np.random.default_rng((seed, len(vector))).standard_normal((tables, planes, len(vector)))
            codes.append(((drawn[len(vector)] @ vector > 0) @ (1 << np.arange(planes))).tolist())
        return pa.array(codes, pa.list_(pa.int64()))

    drawn: dict[int, np.ndarray] = {}
    code = F.arrow_udf(sides, "array<bigint>").asNondeterministic()("unit")
    return vectors.select("node", "space", F.posexplode(code).alias("table", "code")).select(
        F.xxhash64("space", "table", "code").alias("group"), "node")


def meetings(groups: DataFrame, vectors: DataFrame, block: int) -> DataFrame:
    """The rows of ``groups`` ``(group, node)`` with their vectors, dealt to parts so that all pairs of a group meet.

    A group of more than ``block`` vectors is split into blocks, and each two
    blocks meet on their own, so that no task has to hold a large group.
    """
    sizes = stored(groups.groupBy("group").agg(F.count("*").alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / block)), "group-sizes")
    parts = max(1, (sizes.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 0) // PART_ROWS)
    mine, low, high = F.pmod(F.xxhash64("node"), "blocks"), F.least("mine", "other"), F.greatest("mine", "other")
    placed = groups.join(sizes, "group").select("group", "node", mine.alias("mine"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = placed.select("group", "node", "mine", low.alias("low"), high.alias("high"), F.pmod(F.xxhash64("group", low, high), F.lit(parts)).alias("part"))
    return dealt.join(vectors.select("node", "unit", "copies"), "node")


def _met(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per meeting of a part: the rows of both sides, which are the same if a block meets itself, and their cosines."""
    units, side = table["unit"].to_pylist(), table["mine"].to_numpy()
    meeting = np.array([table[c].to_numpy() for c in ("group", "low", "high")])
    order = np.lexsort(meeting)
    for rows in np.split(order, np.flatnonzero((np.diff(meeting[:, order]) != 0).any(axis=0)) + 1):
        low, high = meeting[1:, rows[0]]
        left, right = rows[side[rows] == low], rows[side[rows] == high]
        if len(left) and len(right):
            matrix = _matrix([units[i] for i in left])
            yield left, right, matrix @ (matrix if low == high else _matrix([units[i] for i in right])).T


def first_reached(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest of the numbers ``left`` and ``right`` that links lead to from each row and each column."""
    none = np.iinfo(np.int64).max
    while True:
        columns = np.minimum(right, np.where(linked, left[:, None], none).min(axis=0))
        rows = np.minimum(left, np.where(linked, columns, none).min(axis=1))
        if (rows == left).all() and (columns == right).all():
            return rows, columns
        left, right = rows, columns


def _largest(values: np.ndarray, wanted: np.ndarray, size: int) -> np.ndarray:
    """Which of the ``wanted`` values are among the ``size`` largest of their row."""
    if values.shape[1] <= size:
        return wanted
    chosen = np.zeros(values.shape, bool)
    np.put_along_axis(chosen, np.argpartition(np.where(wanted, values, -2), -size, axis=1)[:, -size:], True, axis=1)
    return chosen & wanted


def compare(met: DataFrame, cosine: float, floor: float, size: int) -> DataFrame:
    """Pairs ``(a, b, cosine)`` from ``meetings``: the nearest of each vector, down to ``floor``, and what links connect.

    All pairs that meet are compared.  Vectors that links of at least
    ``cosine`` connect are each paired with the first of them, without a cosine.
    The ``size`` nearest are taken apart for connected and other vectors.
    """
    def meet(table: pa.Table) -> pa.Table:
        node, found = table["node"].to_numpy(), [_pairs(*np.empty((2, 0), np.int64), np.empty(0))]
        for left, right, near in _met(table):
            a, b = node[left], node[right]
            close = (near >= floor) & (a[:, None] != b)
            if not close.any():
                continue
            first_a, first_b = first_reached(near >= cosine, a, b)
            for ends, first in ((a, first_a), (b, first_b)):
                moved = ends != first
                found.append(_pairs(ends[moved], first[moved], np.full(moved.sum(), np.nan)))
            same = first_a[:, None] == first_b
            kept = np.zeros(near.shape, bool)
            for wanted in (close & same, close & ~same):
                kept |= _largest(near, wanted, size) | _largest(near.T, wanted.T, size).T
            i, j = np.nonzero(kept)
            found.append(_pairs(a[i], b[j], near[i, j]))
        return pa.Table.from_batches(found)

    return met.groupBy("part").applyInArrow(meet, PAIR).withColumn("cosine", F.nanvl("cosine", F.lit(None))).distinct()


def _pairs(a: np.ndarray, b: np.ndarray, cosine: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(cosine)], names=["a", "b", "cosine"])


def links_of(pairs: DataFrame, cosine: float) -> DataFrame:
    """The pairs that links connect, directly or not."""
    return pairs.where(F.col("cosine").isNull() | (F.col("cosine") >= cosine)).select("a", "b")


def best_lists(pairs: DataFrame, groups: DataFrame, size: int) -> DataFrame:
    """The pairs that are among the ``size`` nearest of either vector, within its group or outside it."""
    distinct = pairs.where("cosine is not null").groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    for end in "ab":
        distinct = distinct.join(groups.select(F.col("node").alias(end), F.col("component").alias(f"group_{end}")), end, "left")
    same = F.coalesce("group_a", "a") == F.coalesce("group_b", "b")
    sides = distinct.select(F.explode(F.array("a", "b")).alias("node"), same.alias("same"), "a", "b", "cosine")
    order = Window.partitionBy("node", "same").orderBy(F.desc("cosine"), F.xxhash64("a", "b"))
    return sides.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size).select("a", "b", "cosine").distinct()


def descend(pairs: DataFrame, vectors: DataFrame, cosine: float, floor: float, size: int, block: int) -> tuple[DataFrame, DataFrame]:
    """Compare neighbours of each vector with each other until fewer than 1 % of the pairs change and no groups are joined.

    Returns the last lists and the groups ``(node, component)`` that all links found so far make.
    """
    groups = connected_components(links_of(pairs, cosine))
    now = stored(best_lists(pairs, groups, size), "neighbours")
    while True:
        both = now.select(F.col("a").alias("group"), F.col("b").alias("node")).unionByName(now.select(F.col("b").alias("group"), F.col("a").alias("node")))
        better = stored(compare(meetings(both, vectors, block), cosine, floor, size), "compared")
        known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        ends = links_of(better, cosine).join(known.toDF("a", "group_a"), "a", "left").join(known.toDF("b", "group_b"), "b", "left")
        joined = not ends.where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).isEmpty()
        if joined:
            groups = connected_components(known.unionByName(links_of(better, cosine)))
        then = stored(best_lists(now.unionByName(better), groups, size), "neighbours")
        changed = then.join(now, ["a", "b"], "left_anti").count()
        now = then
        if not joined and changed <= 0.01 * now.count():
            return now, groups


def count_links(groups: DataFrame, vectors: DataFrame, cosine: float, block: int) -> DataFrame:
    """``(node, n_links)`` for ``groups`` ``(node, component)``: links to other vectors of the group, copies counted."""
    def count(table: pa.Table) -> pa.Table:
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        links = np.zeros(len(node), np.int64)
        for left, right, near in _met(table):
            linked = (near >= cosine) & (node[left][:, None] != node[right])
            links[left] += np.where(linked, copies[right], 0).sum(axis=1)
            if left[0] != right[0]:
                links[right] += np.where(linked, copies[left][:, None], 0).sum(axis=0)
        return pa.table({"node": node, "n_links": links})

    met = meetings(groups.select(F.col("component").alias("group"), "node"), vectors, block)
    return met.groupBy("part").applyInArrow(count, "node bigint, n_links bigint").groupBy("node").agg(F.sum("n_links").alias("n_links"))


def audit(vectors: DataFrame, links: DataFrame, cosine: float, size: int) -> float:
    """The mean share of its links that a vector has in ``links``, over ``size`` random vectors; 1 if none has any.

    Every vector with links counts the same.  Vectors with few and with many
    links are averaged apart, and the lower mean is returned.
    """
    sample = vectors.orderBy(F.xxhash64("node", F.lit(1))).limit(size).select("node", "space", "unit", "copies").collect()
    asked: dict[int, list[int]] = {}
    for i, row in enumerate(sample):
        asked.setdefault(row.space, []).append(i)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        true = np.zeros(len(sample), np.int64)
        wanted = {space: _matrix([sample[i].unit for i in places]).T for space, places in asked.items()}
        for batch in batches:
            spaces, units, copies = batch["space"].to_numpy(), batch["unit"].to_pylist(), batch["copies"].to_numpy()
            for space in set(spaces.tolist()) & set(asked):
                same = np.flatnonzero(spaces == space)
                true[asked[space]] += copies[same] @ (_matrix([units[j] for j in same]) @ wanted[space] >= cosine)
        yield pa.RecordBatch.from_arrays([pa.array([s.node for s in sample], pa.int64()), pa.array(true)], names=["node", "true"])

    true = vectors.select("space", "unit", "copies").mapInArrow(search, "node bigint, true bigint").groupBy("node").agg(F.sum("true").alias("true"))
    copies = {s.node: s.copies for s in sample}
    counts = [(r.true - copies[r.node], r.n_links or 0) for r in true.join(links, "node", "left").collect()]
    shares = [[found / all_ for all_, found in counts if all_ and (all_ <= FEW_LINKS) == few] for few in (True, False)]
    return min((sum(s) / len(s) for s in shares if s), default=1.0)


def linked_embeddings(embeddings: DataFrame, cosine: float = COSINE, list_size: int = LIST_SIZE, recall: float = RECALL,
                      attempts: int = 3, block: int = BLOCK) -> DataFrame:
    """Per row of ``embeddings``: ``vec_id, n_links, component_id, kept``.

    Rows are linked if their labels are equal and not null and the cosine of
    their vectors, in double precision, is at least ``cosine``.  ``component_id``
    is the smallest ``vec_id`` that links lead to, and that row is ``kept``.
    Null, empty, zero and non-finite vectors, and vectors of different lengths,
    have no links.  Rows that repeat an id are linked as separate vectors.

    If the audited recall is still below ``recall`` after so many ``attempts``,
    all vectors of each label are compared, which takes time with their square.
    """
    units = embeddings.select("vec_id", "label", unit_vector(F.col("embedding")).alias("unit")).select(
        "vec_id", F.when(F.col("label").isNotNull(), F.col("unit")).alias("unit"), F.xxhash64("label", F.length("unit")).alias("space"))
    keyed = units.withColumn("key", F.unhex(F.md5(F.concat(F.col("space").cast("string").cast("binary"), "unit"))))
    rows = stored(keyed.select("vec_id", "key"), "vector-keys")
    equal = keyed.where("key is not null").groupBy("key").agg(
        F.first("space").alias("space"), F.first("unit").alias("unit"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    vectors = stored(equal.withColumn("node", F.monotonically_increasing_id()), "vectors")

    # Two links in a row still leave this cosine, so lists need nothing farther.
    floor, pairs = math.cos(2 * math.acos(cosine)), None
    for seed in range(attempts):
        near = stored(compare(meetings(plane_buckets(vectors, cosine, seed), vectors, block), cosine, floor, list_size), "compared")
        lists, groups = descend(near if pairs is None else near.unionByName(pairs), vectors, cosine, floor, list_size, block)
        links = stored(count_links(groups, vectors, cosine, block), "link-counts")
        if audit(vectors, links, cosine, AUDITED) >= recall:
            break
        known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"), F.lit(None).cast("double").alias("cosine"))
        pairs = lists.unionByName(known)
    else:
        everything = meetings(vectors.select(F.col("space").alias("group"), "node"), vectors, block)
        groups = connected_components(links_of(compare(everything, cosine, cosine, 1), cosine))
        links = stored(count_links(groups, vectors, cosine, block), "link-counts")

    judged = vectors.select("node", "key", "copies", "first_id").join(groups, "node", "left").join(links, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = judged.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = judged.join(smallest, "component").select("key", "component_id", (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"))
    return rows.join(found, "key", "left").withColumn("component_id", F.coalesce("component_id", "vec_id")).select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
