"""Which tokens of two tokenizers cover the same text.

Both tokenizers end a token before a space that follows a letter or mark, so a
text is aligned piece by piece, and each distinct piece once per worker. In a
piece, two dictionaries lead from the byte where a token ends to its index; the
ends that both have cut the piece into groups of tokens with equal bytes.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vejrlake.llm.frames import map_texts, read_documents, stored
from vejrlake.llm.sharing import BROADCAST_ROWS, groups
from vejrlake.llm.textarrays import Texts, ranges, row_sums
from vejrlake.operators.joins import small_side

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_TOKENIZER_FILE = "piece_bpe_32k.model"
# Distinct pieces of text a worker remembers before it starts anew.
REMEMBERED_PIECES = 600_000

Group = tuple[int, int, int, int]


def read_tokenizers(folder: str | None = None) -> tuple[str, bytes]:
    """Definitions of the byte-level and the sentence-piece tokenizer; ``folder`` defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_TOKENIZER_FILE), encoding="utf-8") as a, open(os.path.join(folder, PIECE_TOKENIZER_FILE), "rb") as b:
        return a.read(), b.read()


def byte_of_character() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else the next from 256 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def token_groups(a_sizes: Sequence[int], b_sizes: Sequence[int]) -> list[Group]:
    """The smallest groups of tokens with the same bytes: slices ``[a, a2)`` and ``[b, b2)`` of the two token lists."""
    a_ends = {end: i for i, end in enumerate(accumulate(a_sizes), 1)}
    b_ends = {end: i for i, end in enumerate(accumulate(b_sizes), 1)}
    found, a, b = [], 0, 0
    for end in sorted(a_ends.keys() & b_ends.keys()):
        found.append((a, a_ends[end], b, b_ends[end]))
        a, b = a_ends[end], b_ends[end]
    return found


def linked_tokens(group: Group, a_sizes: Sequence[int], b_sizes: Sequence[int]) -> list[tuple[int, int]]:
    """Index pairs of a group's tokens whose bytes overlap."""
    a, a_stop, b, b_stop = group
    if a_stop - a == 1 or b_stop - b == 1:
        return [(i, j) for i in range(a, a_stop) for j in range(b, b_stop)]
    links, a_end, b_end = [], a_sizes[a], b_sizes[b]
    while True:
        links.append((a, b))
        if a_end == b_end and a + 1 == a_stop:
            return links
        next_a, next_b = a_end <= b_end, b_end <= a_end
        if next_a:
            a += 1
            a_end += a_sizes[a]
        if next_b:
            b += 1
            b_end += b_sizes[b]


class PieceAligner:
    """Tokenizes and aligns pieces of text, each distinct one once."""

    _by_definition: dict[int, PieceAligner] = {}

    def __init__(self, byte_definition: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_definition)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = SentencePieceProcessor(model_proto=piece_model)
        byte = byte_of_character()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(byte[c] for c in token)
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))]
        self.a_sizes, self.b_sizes = list(map(len, self.a_bytes)), list(map(len, self.b_bytes))
        self.a_names, self.b_names = list(map(str, range(len(self.a_bytes)))), list(map(str, range(len(self.b_bytes))))
        self.forget()

    @classmethod
    def get(cls, definitions: tuple[str, bytes]) -> PieceAligner:
        """The worker's aligner, kept between tasks."""
        key = hash(definitions)
        if key not in cls._by_definition:
            cls._by_definition[key] = cls(*definitions)
        return cls._by_definition[key]

    def forget(self) -> None:
        self.number: dict[int, int] = {}
        self.groups: list[bytes | None] = []
        self.sizes = np.zeros((0, 5), np.int64)  # tokens A, tokens B, groups, links, and where the links begin
        self.links = np.zeros(0, np.int64)

    def learn(self, pieces: list[bytes]) -> np.ndarray:
        """Numbers of new pieces, each beginning with a space, which the second tokenizer adds by itself.

        A piece whose tokens don't give back its bytes has no groups text.
        """
        texts = [p.decode() for p in pieces]
        sizes, links = [], []
        start, n_b = len(self.links), len(self.b_bytes)
        for piece, first, b_ids in zip(pieces, self.a.encode_batch_fast(texts, add_special_tokens=False),
                                       self.b.encode([t[1:] for t in texts], num_threads=1)):
            a_ids = first.ids
            if b"".join([self.a_bytes[i] for i in a_ids]) != piece or b"".join([self.b_bytes[i] for i in b_ids]) != piece:
                self.groups.append(None)
                sizes.append((0, 0, 0, 0, start))
                continue
            a_sizes, b_sizes = [self.a_sizes[i] for i in a_ids], [self.b_sizes[i] for i in b_ids]
            a_names, b_names = [self.a_names[i] for i in a_ids], [self.b_names[i] for i in b_ids]
            found = token_groups(a_sizes, b_sizes)
            pairs = [a_ids[i] * n_b + b_ids[j] for g in found for i, j in linked_tokens(g, a_sizes, b_sizes)]
            self.groups.append(";".join([f"{','.join(a_names[a:a2])}|{','.join(b_names[b:b2])}" for a, a2, b, b2 in found]).encode())
            sizes.append((len(a_ids), len(b_ids), len(found), len(pairs), start))
            links += pairs
            start += len(pairs)
        self.sizes = np.concatenate([self.sizes, np.array(sizes, np.int64).reshape(-1, 5)])
        self.links = np.concatenate([self.links, np.array(links, np.int64)])
        return np.arange(len(self.groups) - len(pieces), len(self.groups))

    def align(self, column: pa.Array) -> list:
        """For each text: tokens of both kinds, groups, links, the groups' digest, and its distinct linked id pairs with their links."""
        t = Texts(column)
        t.data = data = np.append(np.uint8(0x20), t.data[:-1])  # each text with a space before it instead of after it
        if len(self.groups) > REMEMBERED_PIECES:
            self.forget()
        starts = piece_starts(data, t.offsets[:-1])
        ends = np.append(starts[1:], len(data))
        keys, first, place = np.unique(t.hashes(starts, ends), return_index=True, return_inverse=True)
        known, raw = keys.tolist(), data.tobytes()
        new = [i for i, k in enumerate(known) if k not in self.number]
        if new:
            numbers = self.learn([raw[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            self.number.update(zip((known[i] for i in new), numbers.tolist()))
        pieces = np.fromiter(map(self.number.__getitem__, known), np.int64, len(known))[place]
        borders = np.searchsorted(starts, t.offsets)

        by_text, digests = [], []
        listed = pieces.tolist()
        for row, (a, b) in enumerate(zip(borders[:-1].tolist(), borders[1:].tolist())):
            numbers = listed[a:b] if t.offsets[row + 1] - t.offsets[row] > 1 else []
            parts = [self.groups[n] for n in numbers]
            if None in parts:  # tokens differ from the text in a piece; only the whole text can tell
                numbers = self.learn([raw[t.offsets[row]:t.offsets[row + 1]]]).tolist()
                parts = [self.groups[n] for n in numbers]
            if parts and None not in parts:
                digests.append(hashlib.sha256(b";".join(parts)).hexdigest())
            else:
                numbers = []
                digests.append("")
            by_text.append(numbers)
        counts = np.fromiter(map(len, by_text), np.int64, len(by_text))
        pieces = np.fromiter((n for numbers in by_text for n in numbers), np.int64, int(counts.sum()))
        borders = np.append(0, np.cumsum(counts))
        totals = [row_sums(self.sizes[pieces, k], borders) for k in range(4)]
        return [*totals, digests, *self._distinct_links(pieces, np.repeat(np.arange(len(counts)), counts), len(counts))]

    def _distinct_links(self, pieces: np.ndarray, rows: np.ndarray, n_rows: int) -> list[pa.Array]:
        """Each text's linked id pairs in order, and how many links each has."""
        each, times = np.unique(rows * len(self.groups) + pieces, return_counts=True)
        row, piece = np.divmod(each, max(1, len(self.groups)))
        n = self.sizes[piece, 3]
        pair = self.links[ranges(self.sizes[piece, 4], n)]
        row, times = np.repeat(row, n), np.repeat(times, n)
        order = np.lexsort((pair, row))
        pair, row, times = pair[order], row[order], times[order]
        first, _ = groups(row * (len(self.a_bytes) * len(self.b_bytes)) + pair)
        borders = pa.array(np.searchsorted(row[first], np.arange(n_rows + 1)), pa.int32())
        total = np.add.reduceat(times, first) if len(first) else times
        return [pa.ListArray.from_arrays(borders, pa.array(pair[first])), pa.ListArray.from_arrays(borders, pa.array(total))]


def piece_starts(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where texts can be cut for both tokenizers: at each row, and at a single space between other characters."""
    last, second, third = (np.append(np.full(k, 0x20, np.uint8), data[:-k]) if len(data) > k else np.full(len(data), 0x20, np.uint8) for k in (1, 2, 3))
    after = np.append(data[1:], np.uint8(0x20))
    # Characters that may be white space beyond ASCII begin with these bytes.
    maybe_space = (last >= 0x80) & ((second == 0xC2) | np.isin(third, (0xE1, 0xE2, 0xE3)))
    cut = (data == 0x20) & (last > 0x20) & ~maybe_space & (after > 0x20)
    cut[rows] = True
    return np.flatnonzero(cut)


def align_tokenizers(docs: DataFrame, definitions: tuple[str, bytes], text: str = "text") -> DataFrame:
    """Each document's tokens, token groups and links under two tokenizers.

    A link is a pair of tokens, one of each kind, whose bytes overlap. An id
    pair counts once for each document that holds it linked, and a link is best
    if no pair of its first id counts higher (``n_best``; ties are best, too);
    ``count_sum`` adds the counts up over the links. Null and empty texts, and
    texts that the tokenizers can't give back, have zeros and an empty digest.
    Repeated rows count as documents of their own; other input columns named
    like a result are left out.

    Texts are tokenized once; their distinct links are stored. Counts are
    broadcast if they are few enough, else joined by a shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definitions)
    b_size = len(PieceAligner(*definitions).b_bytes)
    results = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"
    kept = [c for c in docs.columns if c not in (text, "row", "n_best", "count_sum")]
    aligned = stored(map_texts(docs, lambda column: PieceAligner.get(shared.value).align(column), results, kept, text)
                     .withColumn("row", F.monotonically_increasing_id()), "aligned")

    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    counts = stored(counts, "pair-counts").withColumn("a", F.expr(f"pair div {b_size}"))
    counts = counts.join(counts.groupBy("a").agg(F.max("n").alias("highest")), "a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.times", F.col("link.pairs").alias("pair"))
    sums = links.join(small_side(counts, BROADCAST_ROWS), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return aligned.drop("pairs", "times").join(sums, "row", "left").withColumns(
        {c: F.coalesce(c, zero) for c in ("n_best", "count_sum")}).drop("row")


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers cover each document."""
    return align_tokenizers(read_documents(spark, data_dir, "doc_id", "text"), read_tokenizers()).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
