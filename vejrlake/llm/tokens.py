"""Token ids by a public tokenizer, and files that hold them.

Encoding a corpus text by text spends most time on words seen before. The
vocabulary used here splits at white space before it merges, so each distinct
word is encoded once per worker and texts are put together from those ids; the
result equals encoding the whole text.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vejrlake.llm.frames import add_offsets, map_texts, part_sums, read_documents, stored
from vejrlake.llm.sharing import BROADCAST_ROWS
from vejrlake.llm.textarrays import ALNUM, SPACED, Texts, ranges, row_sums
from vejrlake.operators.joins import small_side
from vejrlake.session import new_run_dir

TOKENIZER_FILE = "word_bpe_49k.json"
# Distinct words a worker remembers before it starts anew.
REMEMBERED_WORDS = 1_500_000
# Row groups are read whole or skipped; pages are the smallest unit a selective read touches.
ROW_GROUP_BYTES = 32 << 20
PAGE_ROWS = 1_000

_PLAIN = ALNUM & (np.arange(256) < 0x80)
_ENDING = np.isin(np.arange(256), list(b".,;:!?"))


def tokenizer_text(folder: str | None = None, file: str = TOKENIZER_FILE) -> str:
    """The tokenizer's definition, to send to the workers; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return f.read()


def vocabulary_size(definition: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition).get_vocab_size()


def _parts(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts, with a point or comma at a word's end as a word of its own: the vocabulary never joins them."""
    starts, ends = t.spans(SPACED)
    long = ends - starts > 1
    at = np.flatnonzero(long & _ENDING[t.data[ends - 1]] & _PLAIN[t.data[ends - 1 - long]])
    marks = ends[at] - 1
    ends[at] -= 1
    return np.insert(starts, at + 1, marks), np.insert(ends, at + 1, marks + 1)


class WordEncoder:
    """Encodes slices of texts, each distinct word once."""

    _by_definition: dict[str, WordEncoder] = {}

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.forget()

    @classmethod
    def get(cls, definition: str) -> WordEncoder:
        """The worker's encoder for a definition, kept between tasks."""
        if definition not in cls._by_definition:
            cls._by_definition[definition] = cls(definition)
        return cls._by_definition[definition]

    def forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)  # sorted hashes of the words known; the next two have their places in ids
        self.start, self.size, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.used = 0

    def learn(self, at: np.ndarray, keys: np.ndarray, words: list[str]) -> None:
        """Remember the ids of new words, whose sorted hashes belong before the places ``at``."""
        new = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        size = np.fromiter(map(len, new), np.int64, len(new))
        total = int(size.sum())
        if self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids[:self.used], np.zeros(max(self.used, total, 1 << 14), np.int32)])
        self.ids[self.used:self.used + total] = np.fromiter((i for ids in new for i in ids), np.int32, total)
        self.keys = np.insert(self.keys, at, keys)
        self.start = np.insert(self.start, at, self.used + np.cumsum(size) - size)
        self.size = np.insert(self.size, at, size)
        self.used += total

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, ``end_id`` after each, and where each text's ids begin."""
        t = Texts(column)
        starts, ends = _parts(t)
        raw = t.data.tobytes()
        # Case makes no difference but to special tokens, whose names begin so.
        keys, first, place = np.unique(t.hashes(starts, ends, lower=b"<|" not in raw), return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED_WORDS:
            self.forget()
        at = np.searchsorted(self.keys, keys)
        new = np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] != keys) if len(self.keys) else np.arange(len(keys))
        if len(new):
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
            self.learn(at[new], keys[new], [raw[a:b].decode() for a, b in spans])
        number = np.searchsorted(self.keys, keys)[place]
        size = self.size[number]
        n_tokens = row_sums(size, t.first_word(starts)) + 1
        borders = np.concatenate([[0], np.cumsum(n_tokens)])
        ids = np.full(borders[-1], end_id, np.int32)
        is_word = np.ones(len(ids), bool)
        is_word[borders[1:] - 1] = False
        ids[is_word] = self.ids[ranges(self.start[number], size)]
        return ids, borders


def id_crcs(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Unsigned CRC-32 of each span of ids as little-endian unsigned 32-bit integers."""
    raw = memoryview(ids.astype("<u4", copy=False)).cast("B")
    return np.fromiter((zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())), np.int64, len(starts))


def stored_ids(docs: DataFrame, definition: str, end_id: int, keep: list[str], text: str = "text") -> tuple[DataFrame, str]:
    """Every text's ids, written once so that later sorts and joins move ids and never encode again.

    Returns the columns in ``keep`` with ``n_tokens`` and ``ids``, little-endian
    integers of the numpy type that is returned, too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    width = "<u2" if max(vocabulary_size(definition), end_id + 1) <= 1 << 16 else "<u4"

    def encode(column):
        ids, borders = WordEncoder.get(shared.value).encode(column, end_id)
        raw, ends = ids.astype(width).tobytes(), (borders * np.dtype(width).itemsize).tolist()
        return [np.diff(borders), pa.array([raw[a:b] for a, b in zip(ends, ends[1:])], pa.binary())]

    return stored(map_texts(docs, encode, "n_tokens long, ids binary", keep, text), "token-ids"), width


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int, text: str = "text") -> None:
    """Encode texts and write their ids in ascending ``doc_id`` order.

    Each file holds a range of ids: ``doc_id``, ``n_tokens``, ``part`` and
    ``part_start`` (ids before the document in its part), and ``ids`` as a list
    column with dictionary encoding, 16 bits an id for vocabularies of up to
    65,536. Row groups are bounded and pages carry indexes, so a read of
    metadata skips the ids, and a read of some documents skips the other pages.
    A null text counts as empty and gives only ``end_id``; null ids come first,
    and repeated ids follow each other ordered by text, which only their rows carry
    into the sort.
    """
    repeated = docs.groupBy(F.col("doc_id").alias("_id")).count().where("count > 1").select("_id", F.lit(True).alias("_repeated"))
    tied = (docs.select("doc_id", text).join(small_side(repeated, BROADCAST_ROWS), F.col("doc_id").eqNullSafe(F.col("_id")), "left")
            .withColumn("_tie", F.when(F.col("_repeated"), F.col(text))))
    encoded, width = stored_ids(tied, definition, end_id, ["doc_id", "_tie"], text)

    def as_lists(column):
        WordEncoder._by_definition.clear()  # a reused worker still holds the words it encoded
        raw = column.to_pylist()
        borders = np.cumsum([0, *map(len, raw)]) // np.dtype(width).itemsize
        return pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(np.frombuffer(b"".join(raw), width).astype(np.int32)))

    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "_tie").drop("_tie")
    (part_sums(ordered, "n_tokens", "part", "part_start", {"ids": ("array<int>", as_lists)}).write
     .option("compression", "zstd").option("parquet.enable.dictionary", "true")
     .option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.row.count.limit", PAGE_ROWS)
     .parquet(path))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the corpus's token files, read back from them."""
    path = new_run_dir(spark, "tokens")
    write_tokens(read_documents(spark, data_dir, "doc_id", "text"), path, tokenizer_text(), end_id=1)

    def check(batches):
        for batch in batches:
            lists = batch.column("ids")
            borders = lists.offsets.to_numpy()
            crc = id_crcs(lists.values.to_numpy(), borders[:-1], borders[1:])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "part", "part_start", "n_tokens")), pa.array(crc)],
                                             names=["doc_id", "part", "part_start", "n_tokens", "ids_crc32"])

    tokens = spark.read.parquet(path)
    checked = tokens.select("doc_id", "part", "part_start", "n_tokens", "ids").mapInArrow(
        check, "doc_id long, part int, part_start long, n_tokens long, ids_crc32 long")
    return add_offsets(checked, tokens, "n_tokens", "part", "part_start").select(
        "doc_id", F.col("part_start").alias("start"), "n_tokens", "ids_crc32")
