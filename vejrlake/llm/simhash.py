"""SimHash near-duplicates through an index of fingerprint bytes.

Two 64-bit fingerprints that differ in at most ``d`` bits share at least
``8 - d`` of their eight bytes, each at its own position. The inverted index
lists fingerprints under every choice of so many positional bytes; pairs from
a list are counted for the bytes they share, those with the guaranteed minimum
are kept, and their bit distance is verified. Only distinct fingerprints are
indexed, so copies add nothing, and a list holds at most ``256 ** d`` of them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vejrlake.llm.components import connected_components
from vejrlake.llm.frames import map_texts, read_documents, stored
from vejrlake.llm.textarrays import LOWER, SPACED, Texts, ranges

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Adds ``fingerprint``, the 64-bit SimHash of each text's word shingles.

    ASCII letters are lower-cased, words are divided by ASCII white space and
    shingles (repeats included) joined by one space. A text of fewer words is
    one shingle; one without words, or null, has the fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    lanes = np.uint64(0x0101010101010101)

    def make(column):
        t = Texts(column)
        starts, ends = t.spans(SPACED)
        first = t.first_word(starts)
        inside = SPACED[t.data]
        after = np.zeros(len(inside), bool)
        after[ends] = True  # the one space kept after each word
        text_bytes = np.where(inside, LOWER[t.data], np.uint8(32))[inside | after]
        size_of = ends - starts
        ends = np.cumsum(size_of + 1) - 1
        starts = ends - size_of
        n_words = np.diff(first)
        count = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
        head = ranges(first[:-1], count)
        tail = np.minimum(head + size, np.repeat(first[1:], count)) - 1
        view = memoryview(text_bytes)
        hashes = np.fromiter((xxh64_intdigest(view[a:b], SEED) for a, b in zip(starts[head].tolist(), ends[tail].tolist())), np.uint64, len(head))
        # Count the set bits of each position in byte lanes, at most 255 hashes at a time.
        blocks = -(-count // 255)
        begin = ranges(np.zeros(len(count), np.int64), blocks) * 255 + np.repeat(np.cumsum(count) - count, blocks)
        ones = np.zeros((t.rows, 8, 8), np.int64)
        if len(begin):
            owner = np.repeat(np.arange(t.rows), blocks)
            edges = np.flatnonzero(np.diff(owner, prepend=-1))
            for bit in range(8):
                sums = np.add.reduceat(hashes >> np.uint64(bit) & lanes, begin)
                ones[owner[edges], :, bit] = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8), edges, axis=0, dtype=np.int64)
        bits = (2 * ones > count[:, None, None]).reshape(-1, 64)
        return [np.packbits(bits, axis=1, bitorder="little").view(np.int64).ravel()]

    return map_texts(docs, make, "fingerprint long", keep, text)


def close_pairs(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints that differ in 1 to ``max_bits`` bits.

    The index has many rows for each fingerprint, more than its estimated size
    tells, so its lists are joined by a shuffle and never sent to every worker.
    """
    shared = 8 - max_bits
    masks = [sum(0xFF << 8 * i for i in chosen) for chosen in combinations(range(8), shared)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    index = distinct.select("fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("positions", "bytes"))
    a, b = index.withColumnRenamed("fingerprint", "a"), index.withColumnRenamed("fingerprint", "b")
    apart = F.col("a").bitwiseXOR(F.col("b"))
    same_bytes = sum((apart.bitwiseAND(F.lit((0xFF << 8 * i) - ((1 << 64) if i == 7 else 0))) == 0).cast("int") for i in range(8))
    return (a.join(b.hint("merge"), ["positions", "bytes"]).where("a < b").where(same_bytes >= shared)
            .where(F.bit_count(apart) <= max_bits).select("a", "b").distinct())


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Groups of documents linked by fingerprints at most ``max_bits`` bits apart.

    Returns ``doc_id``, the columns in ``keep``, ``fingerprint`` (16 hex
    digits), ``component_id`` (smallest ``doc_id`` reachable, null if none has
    an id) and ``group_fingerprint``, the same for all rows of a group. Repeated
    rows and ids are each linked by their own text.
    """
    marked = stored(fingerprints(docs, size, ["doc_id", *(keep or [])], text), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    roots = connected_components(close_pairs(distinct, max_bits))
    grouped = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("_root"))
    least = grouped.groupBy("_root").agg(F.min("least_id").alias("component_id"))
    named = grouped.join(least, "_root").select("fingerprint", "component_id", "_root")
    as_hex = lambda c: F.lower(F.lpad(F.hex(c), 16, "0"))
    return marked.join(named.hint("merge"), "fingerprint").select(
        "doc_id", *(keep or []), as_hex("fingerprint").alias("fingerprint"), "component_id", as_hex("_root").alias("group_fingerprint"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_documents(spark, data_dir, "doc_id", "text")).drop("group_fingerprint")
