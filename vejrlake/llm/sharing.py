"""Finding what documents share, when every place in every text is a candidate.

Hashes of places are far more numerous than documents, so they travel as
arrays: a task deals its hashes out to buckets, each bucket's arrays meet in
one task, and numpy finds the hashes that match. Matches within a task's own
texts are settled before the shuffle, which sends at most two places for each
hash, so a passage that a third of all documents hold doesn't fill a bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vejrlake.llm.frames import stored
from vejrlake.llm.textarrays import slices
from vejrlake.operators.joins import small_side

# Places gathered before they are dealt out.
GATHERED = 2_000_000
BUCKETS_A_PARTITION = 4
# Documents whose ids may be broadcast (8 bytes each); more take a shuffle join.
BROADCAST_ROWS = 4_000_000

# For places sorted by hash and order: which ones have a match, and which ones others must see.
Rule = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of each run of equal values."""
    starts = np.flatnonzero(np.append(np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]))
    return starts, np.diff(np.append(starts, len(keys)))


def found_twice(keys: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place matches if its hash stands anywhere else; the first two are sent on."""
    starts, sizes = groups(keys)
    rank = np.arange(len(keys)) - np.repeat(starts, sizes)
    return np.repeat(sizes > 1, sizes), rank < 2


def found_before(keys: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place matches if its hash also stands in a document of lower order; the lowest are sent on."""
    starts, sizes = groups(keys)
    later = order > np.repeat(order[starts], sizes)
    return later, ~later


def buckets(df: DataFrame) -> int:
    return BUCKETS_A_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dealt(bucket: np.ndarray, columns: Sequence[np.ndarray]) -> list[pa.Array]:
    """One row for each bucket that has entries: its number and its part of each column."""
    order = np.argsort(bucket, kind="stable")
    starts, sizes = groups(bucket[order])
    borders = pa.array(np.append(starts, len(bucket)), pa.int32())
    return [pa.array(bucket[order][starts].astype(np.int32))] + [pa.ListArray.from_arrays(borders, pa.array(c[order])) for c in columns]


def by_document(rows: np.ndarray, found: np.ndarray, n: int) -> pa.RecordBatch:
    """What was found in which documents, dealt to the documents' buckets."""
    return pa.RecordBatch.from_arrays(dealt(rows % n, [rows, found]), names=["bucket", "rows", "found"])


def collected(found: DataFrame, kind: str) -> DataFrame:
    """One row for each document from the batches of ``by_document``: all that was found there, an array of ``kind``."""
    def merge(batches):
        held = [[b.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("rows", "found")] for b in batches if b.num_rows]
        if held:
            rows, values = (np.concatenate(c) for c in zip(*held))
            order = np.argsort(rows, kind="stable")
            starts, _ = groups(rows[order])
            lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(rows)), pa.int32()), pa.array(values[order]))
            yield pa.RecordBatch.from_arrays([pa.array(rows[order][starts]), lists], names=["row", "found"])

    return found.repartition(buckets(found) // BUCKETS_A_PARTITION, "bucket").mapInArrow(merge, f"row long, found array<{kind}>")


def gathered(parts: Iterator[Sequence[np.ndarray]]) -> Iterator[list[np.ndarray]]:
    """The same arrays joined until they have about ``GATHERED`` values each."""
    held: list[Sequence[np.ndarray]] = []
    for part in parts:
        held.append(part)
        if sum(len(p[0]) for p in held) > GATHERED:
            yield [np.concatenate(c) for c in zip(*held)]
            held = []
    if held:
        yield [np.concatenate(c) for c in zip(*held)]


def matching_places(df: DataFrame, places_of: Callable[[pa.RecordBatch], list[np.ndarray]], rule: Rule, text: str = "text") -> DataFrame:
    """``row`` and ``found``, the places in each document that match by ``rule``.

    ``places_of`` gives hashes and row numbers, and, where hashes alone don't
    tell, the documents' order and the places; without these, ``found`` has the
    hashes.
    """
    n = buckets(df)
    wide = len(places_of(None)) == 4
    schema = "bucket int, keys array<long>, rows array<long>" + ", ranks array<long>, places array<int>" * wide

    def sort(columns):
        keys, order = columns[0], columns[2] if wide else columns[1]
        by = np.lexsort((order, keys))
        return [c[by] for c in columns]

    def send(batches):
        for columns in gathered(map(places_of, slices(batches, text))):
            columns = sort(columns)
            matched, sent = rule(columns[0], columns[2] if wide else columns[1])
            for mask, settled in ((sent, 0), (matched, n)):
                part = [c[mask] for c in columns]
                if len(part[0]):
                    bucket = (part[1] if settled else part[0]).astype(np.uint64) % np.uint64(n)
                    yield pa.RecordBatch.from_arrays(dealt(bucket.astype(np.int64) + settled, [part[0].view(np.int64), *part[1:]]),
                                                     names=["bucket", "keys", "rows", *["ranks", "places"] * wide])

    def settle(batches):
        held = []
        for batch in batches:
            settled = batch.column("bucket").to_numpy() >= n
            for mask in (settled, ~settled):
                part = batch.filter(pa.array(mask))
                columns = [part.column(c).flatten().to_numpy(zero_copy_only=False) for c in part.schema.names[1:]]
                if mask is settled:
                    if len(columns[0]):
                        yield by_document(columns[1], columns[3] if wide else columns[0], n)
                else:
                    held.append(columns)
        if held:
            columns = sort([np.concatenate(c) for c in zip(*held)])
            matched = rule(columns[0], columns[2] if wide else columns[1])[0]
            if matched.any():
                yield by_document(columns[1][matched], (columns[3] if wide else columns[0])[matched], n)

    kind = "int" if wide else "long"
    return collected(df.mapInArrow(send, schema).repartition(n // BUCKETS_A_PARTITION, "bucket")
                     .mapInArrow(settle, f"bucket int, rows array<long>, found array<{kind}>"), kind)


def split_by_match(numbered: DataFrame, found: DataFrame, name: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The documents without a match, those with one, stored, and what was found in these."""
    found = stored(found, f"{name}-hints")
    ids = small_side(found.select("row"), BROADCAST_ROWS)
    some = stored(numbered.join(ids, "row", "left_semi"), f"{name}-texts")
    return numbered.join(ids, "row", "left_anti"), some, found


def with_found(none: DataFrame, some: DataFrame, found: DataFrame) -> DataFrame:
    """All documents again, with what was found in the end; an empty list where nothing was."""
    empty = F.array().cast(found.schema["found"].dataType)
    return none.withColumn("found", empty).unionByName(
        some.join(found, "row", "left").withColumn("found", F.coalesce("found", empty)))
