"""Hard negatives: rows of another label that score almost as high as a true match.

Rows are ordered along a Hilbert curve and stored in blocks with the least and
greatest value of each dimension. From these, interval arithmetic bounds every
score an anchor can reach in a block, so blocks outside all its score windows
aren't scored. Scores are exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vejrlake.llm.frames import stored
from vejrlake.operators.joins import small_side

SCALE = 256
BLOCK_ROWS = 1_024
# The dimensions with the largest spread place a row on the curve.
CURVE_DIMENSIONS, CURVE_BITS = 10, 6
ANCHORS_A_GROUP = 1_024
# Anchors are compared with all rows in sets of this many groups, which are broadcast.
GROUPS_AT_ONCE = 64
_ANCHOR_CHUNK = 128
LOWEST, HIGHEST = -(1 << 51), 1 << 51

_ROWS = "vec_id long, label int, vector array<long>"
_BLOCKS = "block long, ids array<long>, labels array<int>, vectors array<long>, low array<long>, high array<long>"
_GROUPS = "group long, anchors array<long>, anchor_labels array<int>, anchor_vectors array<long>, least array<long>, most array<long>"


def scaled_rows(embeddings: DataFrame) -> DataFrame:
    """Rows that can be compared, with each component as ``floor(256 * x)``."""
    def usable(x: Column) -> Column:
        return x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))

    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", usable))
    return rows.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), vector.alias("vector")).groupBy("vec_id").agg(
        F.min(F.struct("label", "vector")).alias("r")).select("vec_id", "r.label", "r.vector")


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of cell numbers, ``bits`` bits a dimension."""
    x = cells.astype(np.int64).T.copy()
    if not len(x):
        return np.zeros(len(cells), np.int64)
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for axis in x:
            turned = (axis & bit) != 0
            swap = np.where(turned, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(turned, below, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> level & 1
    return key


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """List values as rows of equal width; absent components count as 0."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return flat.reshape(len(column), width)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def _gathered(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[int, pa.Table]]:
    """The rows of a task in tables of ``size`` rows, each with a number of its own."""
    number, held = TaskContext.get().partitionId() << 32, []
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, size - sum(b.num_rows for b in held))
            held.append(part)
            batch = batch.slice(part.num_rows)
            if sum(b.num_rows for b in held) == size:
                yield number, pa.Table.from_batches(held).combine_chunks()
                number, held = number + 1, []
    if held:
        yield number, pa.Table.from_batches(held).combine_chunks()


def _one_row(number: int, columns: Sequence[np.ndarray], schema: str) -> pa.RecordBatch:
    names = [f.split()[0] for f in schema.split(", ")]
    kinds = [pa.list_(pa.int32() if f.endswith("<int>") else pa.int64()) for f in schema.split(", ")[1:]]
    return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *(pa.array([c.ravel()], k) for c, k in zip(columns, kinds))], names=names)


def candidate_blocks(rows: DataFrame) -> tuple[DataFrame, int]:
    """All rows in stored blocks along the curve, and the number of dimensions."""
    rows = stored(rows, "scaled-vectors")
    spread = rows.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(
        F.min("x").alias("low"), F.max("x").alias("high"), F.stddev_pop("x").alias("s")).orderBy(F.desc("s"), "at").collect()
    width, used = len(spread), spread[:CURVE_DIMENSIONS]
    at, low, high = (np.array([r[k] for r in used], np.int64) for k in ("at", "low", "high"))

    def place(batches):
        for batch in batches:
            cells = (matrix(batch.column("vector"), width)[:, at] - low) * ((1 << CURVE_BITS) - 1) // np.maximum(high - low, 1)
            curve = hilbert_keys(np.clip(cells, 0, (1 << CURVE_BITS) - 1), CURVE_BITS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(curve)], names=[*batch.schema.names, "curve"])

    def block(batches):
        for number, table in _gathered(batches, BLOCK_ROWS):
            table = table.sort_by("vec_id").combine_chunks()
            vectors = matrix(table.column("vector").chunk(0), width)
            yield _one_row(number, [table.column("vec_id").to_numpy(), table.column("label").to_numpy(), vectors,
                                    vectors.min(axis=0, initial=HIGHEST), vectors.max(axis=0, initial=LOWEST)], _BLOCKS)

    placed = rows.mapInArrow(place, f"{_ROWS}, curve long").repartitionByRange("curve", "vec_id").sortWithinPartitions("curve", "vec_id")
    return stored(placed.mapInArrow(block, _BLOCKS), "vector-blocks"), width


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products as exact integers."""
    largest = max(1, int(np.abs(anchors).max(initial=0))) * max(1, int(np.abs(rows).max(initial=0)))
    if largest * max(1, rows.shape[1]) < 1 << 53:
        return (anchors.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64)
    return anchors @ rows.T


def best_in_windows(blocks: DataFrame, anchors: DataFrame, width: int, top: int, same_label: bool) -> DataFrame:
    """The ``top`` rows in each anchor's score windows, highest first, ties by ``vec_id``: ``vec_id`` of the anchor, ``window, rank, id, score``.

    ``anchors`` has ``vec_id, label, vector, near`` and the arrays ``least`` and
    ``most`` with the inclusive bounds of each window. Only rows of the same
    label count, or only those of others.
    """
    n_windows = int(anchors.agg(F.max(F.size("least"))).first()[0] or 0)
    if not n_windows:
        return blocks.sparkSession.createDataFrame([], "vec_id long, window int, rank int, id long, score long")

    def group(batches):
        for number, t in _gathered(batches, ANCHORS_A_GROUP):
            least, most = (np.full((t.num_rows, n_windows), fill, np.int64) for fill in (1, 0))  # a missing window holds nothing
            for bounds, name in ((least, "least"), (most, "most")):
                lists = t.column(name).chunk(0)
                bounds[np.arange(n_windows) < np.diff(lists.offsets.to_numpy())[:, None]] = lists.flatten().to_numpy()
            yield _one_row(number, [t.column("vec_id").to_numpy(), t.column("label").to_numpy(), matrix(t.column("vector").chunk(0), width), least, most], _GROUPS)

    ordered = anchors.select("vec_id", "label", "vector", "near", "least", "most").repartitionByRange("near", "vec_id").sortWithinPartitions("near", "vec_id")
    groups = stored(ordered.mapInArrow(group, _GROUPS), "anchor-groups")

    def choose(batches):
        """Pairs of a group and a block in which some anchor's score may lie in one of its windows."""
        for batch in batches:
            near = []
            for r in range(batch.num_rows):
                a, low, high, least, most = (batch.column(c)[r].values.to_numpy() for c in ("anchor_vectors", "low", "high", "least", "most"))
                a = a.reshape(-1, width)
                up, down = np.maximum(a, 0), np.minimum(a, 0)
                greatest, smallest = up @ high + down @ low, up @ low + down @ high
                near.append(bool(((greatest[:, None] >= least.reshape(-1, n_windows)) & (smallest[:, None] <= most.reshape(-1, n_windows))).any()))
            yield batch.select(["group", "block"]).filter(pa.array(near, pa.bool_()))

    def search(batches):
        held: dict[int, tuple] = {}
        for batch in batches:
            for r in range(batch.num_rows):
                row = {c: batch.column(c)[r].values.to_numpy() if c not in ("group", "block") else batch.column(c)[r].as_py() for c in batch.schema.names}
                ids = row["anchors"]
                if row["group"] not in held:
                    held[row["group"]] = (ids, np.full((len(ids), n_windows, top), LOWEST), np.zeros((len(ids), n_windows, top), np.int64))
                _improve(held[row["group"]], row, width, same_label)
        for ids, score, found in held.values():
            a, w, k = np.nonzero(score > LOWEST)
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(w.astype(np.int32)), pa.array(found[a, w, k]), pa.array(score[a, w, k])],
                                             names=["vec_id", "window", "id", "score"])

    numbers = sorted(r[0] for r in groups.select("group").collect())
    found = None
    for first in range(0, len(numbers), GROUPS_AT_ONCE):
        some = F.broadcast(groups.where(F.col("group").between(numbers[first], numbers[first:first + GROUPS_AT_ONCE][-1])))
        zones = blocks.select("block", "low", "high").crossJoin(some.select("group", "anchor_vectors", "least", "most"))
        chosen = stored(zones.mapInArrow(choose, "group long, block long"), "chosen-blocks")
        pairs = blocks.select("block", "ids", "labels", "vectors").join(small_side(chosen), "block").join(some, "group")
        part = pairs.mapInArrow(search, "vec_id long, window int, id long, score long")
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("vec_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _improve(held: tuple, row: dict, width: int, same_label: bool) -> None:
    """Merge the rows of a block into the best found so far for a group of anchors."""
    anchors, best, found = held
    rows, ids = row["vectors"].reshape(-1, width), row["ids"]
    vectors, n_windows, top = row["anchor_vectors"].reshape(-1, width), best.shape[1], best.shape[2]
    least, most = row["least"].reshape(-1, n_windows), row["most"].reshape(-1, n_windows)
    for start in range(0, len(anchors), _ANCHOR_CHUNK):
        part = slice(start, start + _ANCHOR_CHUNK)
        score = scores(vectors[part], rows)
        allowed = ((row["anchor_labels"][part, None] == row["labels"]) == same_label) & (anchors[part, None] != ids)
        for w in range(n_windows):
            # A row must also beat the last of the best so far, or tie with it.
            floor = np.maximum(least[part, w], best[part, w, -1])
            inside = allowed & (score >= floor[:, None]) & (score <= most[part, w][:, None])
            a, r = np.nonzero(inside)
            if not len(a):
                continue
            order = np.lexsort((ids[r], -score[a, r], a))
            a, r = a[order], r[order]
            rank = np.arange(len(a)) - np.searchsorted(a, a)
            a, r, rank = a[rank < top], r[rank < top], rank[rank < top]
            new_score, new_id = np.full((len(score), top), LOWEST), np.zeros((len(score), top), np.int64)
            new_score[a, rank], new_id[a, rank] = score[a, r], ids[r]
            both, both_ids = np.concatenate([best[part, w], new_score], axis=1), np.concatenate([found[part, w], new_id], axis=1)
            order = np.lexsort((both_ids, -both), axis=-1)[:, :top]
            best[part, w], found[part, w] = np.take_along_axis(both, order, axis=1), np.take_along_axis(both_ids, order, axis=1)


def hard_negatives(embeddings: DataFrame, every: int = 100, top: int = 5, least_percent: int = 80) -> DataFrame:
    """For each anchor and each of its positives, the ``top`` hardest negatives.

    ``embeddings`` has ``vec_id, label, embedding``; anchors are the rows whose
    id is divisible by ``every``. A row's score is its inner product with the anchor, in whole
    numbers after scaling by 256. Positives are the ``top`` other rows of the
    anchor's label with the highest scores; negatives are rows of other labels
    that score at least ``least_percent`` of a positive and no more than it.
    Ties go by ``vec_id``.

    Rows take no part if their id, label or vector is null or a component is
    null or not finite. Of rows with one id, that with the lowest label and
    vector stands for all. Shorter vectors count as filled up with zeros. Other
    columns are ignored. Components may be as large as exact 52-bit scores
    allow.
    """
    blocks, width = candidate_blocks(scaled_rows(embeddings))

    def with_floor(batches):
        """Each anchor with the last of its best scores within its own block, which bounds where its positives can lie."""
        for batch in batches:
            for r in range(batch.num_rows):
                ids, labels, vectors = (batch.column(c)[r].values.to_numpy() for c in ("ids", "labels", "vectors"))
                vectors = vectors.reshape(-1, width)
                at = np.flatnonzero(ids % every == 0)
                score = np.where((labels[at, None] == labels) & (ids[at, None] != ids), scores(vectors[at], vectors), LOWEST)
                floor = np.sort(score, axis=1)[:, -top] if len(ids) >= top else np.full(len(at), LOWEST)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[at]), pa.array(labels[at]), pa.array(list(vectors[at]), pa.list_(pa.int64())), pa.array(np.full(len(at), batch.column("block")[r].as_py())),
                     pa.array(list(floor[:, None]), pa.list_(pa.int64())), pa.array([[HIGHEST]] * len(at), pa.list_(pa.int64()))],
                    names=["vec_id", "label", "vector", "near", "least", "most"])

    anchors = stored(blocks.select("block", "ids", "labels", "vectors").mapInArrow(
        with_floor, f"{_ROWS}, near long, least array<long>, most array<long>"), "anchors")
    positives = stored(best_in_windows(blocks, anchors, width, top, same_label=True), "positives")

    windows = positives.groupBy("vec_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("_p")).select(
        "vec_id", F.expr(f"transform(_p, p -> (p.score * {least_percent} + 99) div 100)").alias("least"), F.expr("_p.score").alias("most"))
    found = best_in_windows(blocks, anchors.drop("least", "most").join(windows, "vec_id"), width, top, same_label=False)
    return found.join(positives.select("vec_id", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
                      ["vec_id", "window"]).select(F.col("vec_id").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
                                                   "positive_score", F.col("score").alias("negative_score"))
