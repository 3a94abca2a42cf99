"""Removal of repeated strings with suffix arrays built bucket by bucket.

Only suffixes whose first ``size`` bytes may repeat matter. Each such string
picks the least hash among its shorter grams as its anchor; equal strings pick
equal anchors, so an anchor seen once in the corpus rules out all strings that
chose it. The rest travel as stretches of text to the bucket of their anchor,
and a task sorts one bucket at a time. Suffixes that still tie after their
first bytes are told apart by a difference-cover sample: the ranks of long
blocks at three of every seven positions, computed once for the bucket, hold a
common offset for any two suffixes.

A passage that many texts hold between different neighbours gives one anchor
as many different stretches. Strings of such crowded anchors are dealt out one
by one, by a hash of the whole string, and a task sends at most two of each.
So no bucket grows with the number of texts that hold a passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vejrlake.llm.frames import map_texts, numbered, read_documents
from vejrlake.llm.sharing import BUCKETS_A_PARTITION, GATHERED, buckets, by_document, collected, dealt, found_twice, gathered, groups, matching_places, split_by_match, with_found
from vejrlake.llm.textarrays import Texts, byte_hashes, covered, mix, ranges, row_sums, slices, sliding_min

REPEAT_BYTES = 200
GRAM_BYTES = 64
# Any two positions have a common offset at which both fall into COVER, modulo PERIOD.
PERIOD, COVER = 7, (0, 1, 3)
# Buckets a task sorts one after another, for each bucket of the shared exchange.
FINER = 8
# Stretches that one anchor may bring to a bucket; more are allowed where buckets hold more on average.
CROWDED = 1_000


def _heads(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number in byte order; ``text`` ends in padding."""
    n = len(text) - 7
    out = np.zeros(n, np.uint64)
    for k in range(8):
        out = out << np.uint64(8) | text[k:k + n]
    return out


def _ranks(values: np.ndarray) -> np.ndarray:
    """Rank of each value in sorted order; equal values have equal ranks."""
    order = np.argsort(values)
    ordered = values[order]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(np.append(np.zeros(min(1, len(order)), bool), ordered[1:] != ordered[:-1]))
    return out


def cover_ranks(text: np.ndarray, heads: np.ndarray, most: int) -> tuple[np.ndarray, int]:
    """Ranks of equally long blocks at the cover's positions, and their length: the longest doubling of the period up to ``most``."""
    n = len(heads)
    sample = np.flatnonzero(np.isin(np.arange(n) % PERIOD, COVER))
    ranks = np.zeros(n, np.int64)
    ranks[sample] = _ranks(heads[sample] >> np.uint64(8))
    length = PERIOD
    while 2 * length <= most:
        second = np.where(sample + length < n, ranks[np.minimum(sample + length, n - 1)], -1)
        ranks[sample] = _ranks(ranks[sample] * (n + 1) + second + 1)
        length *= 2
    return ranks, length


def repeated_suffixes(text: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Which of the ``size``-byte strings at ``starts`` equal another one."""
    text = np.append(text, np.zeros(size + 16, np.uint8))
    heads = _heads(text)
    out = np.zeros(len(starts), bool)
    order = np.argsort(heads[starts], kind="stable")
    _, sizes = groups(heads[starts][order])
    tied = order[np.repeat(sizes > 1, sizes)]
    if not len(tied):
        return out
    at = starts[tied]
    ranks, length = cover_ranks(text, heads, size - PERIOD + 1)
    step = (size - PERIOD + 1 - length) // PERIOD * PERIOD  # a second block reaches to the string's end
    keys = []
    for offset in range(PERIOD):
        here = np.flatnonzero(np.isin((at + offset) % PERIOD, COVER))
        p = at[here]
        joint = heads[p]
        for part in (ranks[p + offset], ranks[p + offset + step], heads[p + size - 16], heads[p + size - 8]):
            joint = mix(joint + part.astype(np.uint64))
        order = np.argsort(joint)
        _, sizes = groups(joint[order])
        keys.append(here[order[np.repeat(sizes > 1, sizes)]])
    out[tied[np.concatenate(keys)]] = True
    return out


def _stretches(t: Texts, size: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with one anchor: anchor hash, first start, number of strings and row."""
    sums = t.byte_sums()
    lengths = np.diff(t.offsets) - 1
    counts = np.maximum(lengths - size + 1, 0)
    if not counts.sum():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), sums
    grams = np.arange(len(t.data) - GRAM_BYTES + 1)
    hashes = byte_hashes(sums, grams, grams + GRAM_BYTES)
    low = np.uint64(0xFFFFFFFF)
    starts = ranges(t.offsets[:-1], counts)
    anchor = (sliding_min(hashes & ~low | grams.astype(np.uint64), size - GRAM_BYTES + 1)[starts] & low).astype(np.int64)
    begins, number = groups(anchor)
    row = np.repeat(np.arange(t.rows), counts)[begins]
    return mix(hashes[anchor[begins]]), starts[begins], number, row, sums


def crowded_anchors(found: DataFrame, n: int) -> np.ndarray:
    """Anchors with more stretches than one of ``n`` buckets should hold; there are fewer than ``n``."""
    average = (found.agg(F.sum(F.size("found"))).first()[0] or 0) // n
    counts = found.select(F.explode("found").alias("anchor")).groupBy("anchor").count()
    return np.array([r["anchor"] for r in counts.where(F.col("count") > max(CROWDED, average)).collect()], np.int64).view(np.uint64)


def _runs(rows: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first place and length of each run of neighbouring places."""
    order = np.lexsort((places, rows))
    rows, places = rows[order], places[order]
    new = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | (np.diff(places, prepend=-1) != 1))
    return rows[new], places[new], np.diff(np.append(new, len(rows)))


def remove_repeated_strings(docs: DataFrame, size: int = REPEAT_BYTES, whole_characters: bool = False,
                            keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Texts without the strings of ``size`` bytes that stand more than once in the corpus.

    Every byte covered by such a string goes, in all places where it stands;
    strings don't run from one text into the next, overlapping ones count, and
    all are judged on the texts as they came in. Adds ``n_bytes``,
    ``n_removed``, ``spans`` (start and end of each removed run, one after the
    other) and ``clean_bytes``. With ``whole_characters``, characters that a
    string cuts go as a whole, so the rest is valid text. A null text counts as
    empty. Repeated rows are repeats of each other. ``docs`` is a stored table,
    or is stored first.
    """
    if size < GRAM_BYTES + PERIOD:
        raise ValueError(f"strings need at least {GRAM_BYTES + PERIOD} bytes")
    results = ["n_bytes", "n_removed", "spans", "clean_bytes"]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in results]
    table = numbered(docs.select(F.col(text).alias("_text"), F.struct(*kept).alias("_kept")))
    buckets_of_rows = buckets(docs)
    n = FINER * buckets_of_rows

    def anchors_of(batch):
        if batch is None:
            return [None] * 2
        keys, _, _, row, _ = _stretches(Texts(batch.column("_text")), size)
        return [keys, batch.column("row").to_numpy()[row]]

    names = ["bucket", "rows", "starts", "numbers", "bytes"]

    def settled(rows, starts, numbers):
        lists = dealt(rows % n + n, [rows, starts.astype(np.int32), numbers.astype(np.int32)])
        return pa.RecordBatch.from_arrays([*lists, pa.array([b""] * len(lists[0]), pa.binary())], names=names)

    def matched_strings(held):
        """Single strings sorted by hash, which of them stand twice, and which two of each stand for all."""
        keys, rows, places = (np.concatenate(c) for c in zip(*held))
        order = np.argsort(keys, kind="stable")
        return keys[order], rows[order], places[order], *found_twice(keys[order], order)

    def send_strings(held):
        keys, rows, places, matched, sent = matched_strings(held)
        if matched.any():
            yield settled(*_runs(rows[matched], places[matched]))
        bucket = (keys[sent] % np.uint64(n)).astype(np.int64) + 2 * n
        order = np.argsort(bucket, kind="stable")
        lists = dealt(bucket[order], [rows[sent][order], places[sent][order].astype(np.int32), np.ones(len(order), np.int32)])
        data, borders = keys[sent][order].tobytes(), (8 * lists[1].offsets.to_numpy().astype(np.int64)).tolist()
        yield pa.RecordBatch.from_arrays([*lists, pa.array([data[a:b] for a, b in zip(borders, borders[1:])], pa.binary())], names=names)

    def send(batches):
        strings = []
        for batch in slices(batches, "_text"):
            t, found = Texts(batch.column("_text")), batch.column("found")
            keys, starts, number, row, sums = _stretches(t, size)
            owner = np.repeat(np.arange(len(found)), np.diff(found.offsets.to_numpy()))
            salt = np.uint64(0x9E3779B97F4A7C15)
            shared = np.isin(keys + row.astype(np.uint64) * salt, found.flatten().to_numpy().view(np.uint64) + owner.astype(np.uint64) * salt)
            keys, starts, number, row = keys[shared], starts[shared], number[shared], row[shared]
            # Equal stretches of this slice settle each other; two of them stand for all in the bucket.
            content = byte_hashes(sums, starts, starts + number + size - 1)
            order = np.argsort(content, kind="stable")
            matched, sent = found_twice(content[order], order)
            ids, begins = batch.column("row").to_numpy()[row], starts - t.offsets[row]
            at = order[matched]
            if len(at):
                yield settled(ids[at], begins[at], number[at])
            at = order[sent]
            single = np.isin(keys[at], crowded)
            alone, at = at[single], at[~single]
            if len(alone):
                places, owner = ranges(starts[alone], number[alone]), np.repeat(alone, number[alone])
                strings.append((byte_hashes(sums, places, places + size), ids[owner], places - t.offsets[row[owner]]))
                if sum(len(x[0]) for x in strings) > GATHERED:
                    yield from send_strings(strings)
                    strings = []
            if len(at):
                bucket = (keys[at] % np.uint64(n)).astype(np.int64)
                at = at[np.argsort(bucket, kind="stable")]
                bucket = np.sort(bucket)
                lists = dealt(bucket, [ids[at], begins[at].astype(np.int32), number[at].astype(np.int32)])
                lengths = number[at] + size - 1
                data = t.data[ranges(starts[at], lengths)].tobytes()
                ends = np.cumsum(lengths)[np.append(np.flatnonzero(bucket[1:] != bucket[:-1]), len(bucket) - 1)]
                pieces = [data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
                yield pa.RecordBatch.from_arrays([*lists, pa.array(pieces, pa.binary())], names=names)
        if strings:
            yield from send_strings(strings)

    def spans(rows, starts, numbers):
        """The bytes under runs of repeated strings, start and end in one number."""
        starts, numbers = starts.astype(np.int64), numbers.astype(np.int64)
        return rows, starts << 32 | starts + numbers + size - 1

    def sort_bucket(held):
        rows, starts, numbers = (np.concatenate([h[i] for h in held]).astype(np.int64) for i in range(3))
        data = np.frombuffer(b"".join(h[3] for h in held), np.uint8)
        lengths = numbers + size - 1
        places = ranges(np.cumsum(lengths) - lengths, numbers)
        repeated = repeated_suffixes(data, places, size)
        owner, at = np.repeat(np.arange(len(rows)), numbers)[repeated], ranges(starts, numbers)[repeated]
        new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(at, prepend=-1) != 1))
        return spans(rows[owner[new]], at[new], np.diff(np.append(new, len(at))))

    def match_bucket(held):
        _, rows, places, matched, _ = matched_strings([(np.frombuffer(h[3], np.uint64), h[0], h[1].astype(np.int64)) for h in held])
        return spans(*_runs(rows[matched], places[matched]))

    def finish(bucket, held):
        return sort_bucket(held) if bucket < n else match_bucket(held)

    def found_spans(batches):
        held, current = [], None
        for batch in batches:
            for bucket, *columns in zip(*(batch.column(c) for c in ("bucket", "rows", "starts", "numbers", "bytes"))):
                rows, starts, numbers = (c.values.to_numpy(zero_copy_only=False) for c in columns[:3])
                if n <= bucket.as_py() < 2 * n:
                    yield spans(rows, starts, numbers)
                    continue
                if bucket.as_py() != current and held:
                    yield finish(current, held)
                    held = []
                current = bucket.as_py()
                held.append((rows, starts, numbers, columns[3].as_py()))
        if held:
            yield finish(current, held)

    def settle(batches):
        """All that a task finds, dealt out together: one row for each partition of documents, however many buckets it sorts."""
        for rows, found in gathered(found_spans(batches)):
            if len(rows):
                yield by_document(rows, found, buckets_of_rows // BUCKETS_A_PARTITION)

    def rewrite(column, found):
        t = Texts(column)
        at = found.flatten().to_numpy(zero_copy_only=False)
        base = np.repeat(t.offsets[:-1], np.diff(found.offsets.to_numpy()))
        gone = covered(len(t.data), base + (at >> 32), base + (at & 0xFFFFFFFF))
        if whole_characters:
            character = np.cumsum((t.data & 0xC0) != 0x80)
            gone = np.bincount(character, gone)[character] > 0
        edges = np.flatnonzero(np.diff(gone.view(np.int8), prepend=np.int8(0)))
        row = np.searchsorted(t.offsets, edges, side="right") - 1
        stay = ~gone
        stay[t.offsets[1:] - 1] = False
        borders = np.append(0, np.cumsum(row_sums(stay, t.offsets))).tolist()
        raw = t.data[stay].tobytes()
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(t.rows + 1)), pa.int32()), pa.array((edges - t.offsets[row]).astype(np.int32)))
        return [np.diff(t.offsets) - 1, row_sums(gone, t.offsets), lists, pa.array([raw[a:b] for a, b in zip(borders, borders[1:])], pa.binary())]

    none, some, hints = split_by_match(table, matching_places(table.select("row", "_text"), anchors_of, found_twice, "_text"), "strings")
    crowded = crowded_anchors(hints, n)
    repeats = collected(some.select("row", "_text").join(hints, "row")
                        .mapInArrow(send, "bucket int, rows array<long>, starts array<int>, numbers array<int>, bytes binary")
                        .repartition(buckets_of_rows // BUCKETS_A_PARTITION, "bucket").sortWithinPartitions("bucket")
                        .mapInArrow(settle, "bucket int, rows array<long>, found array<long>"), "long")
    return map_texts(with_found(none, some, repeats), rewrite, "n_bytes long, n_removed long, spans array<int>, clean_bytes binary",
                     ["_kept"], "_text", also="found").select("_kept.*", *results)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that repeat."""
    return remove_repeated_strings(read_documents(spark, data_dir, "doc_id", "text"), keep=["doc_id"]).select(
        "doc_id", "n_bytes", "n_removed", (F.size("spans") / 2).cast("long").alias("n_spans"), F.sha2("clean_bytes", 256).alias("kept_sha256"))
