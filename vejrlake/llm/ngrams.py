"""Language-model scores from an interpolated modified Kneser-Ney trigram model.

Spark counts words, word pairs and triples; the counts are stored as sorted
hash arrays in the shared work folder, one file for each range of hashes, and
workers map the files into memory, so a model larger than a worker's memory
still scores. Triples count as often as they stand in the texts, pairs and
words by how many different words come before them.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vejrlake.llm.frames import doc_hash_remainder, map_texts, read_documents
from vejrlake.llm.sharing import BUCKETS_A_PARTITION, buckets, groups
from vejrlake.llm.textarrays import Texts, mix, row_sums, slices
from vejrlake.session import new_run_dir

FOLDS = 5
HELD_OUT = 1
# Text looked up at once: the more sorted hashes, the closer together they lie in the stored arrays.
LOOKUP_BYTES = 4 << 20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Words gathered before their counts are dealt out.
GATHERED_WORDS = 4_000_000


@dataclass
class ArrayFolder:
    """Sorted hash arrays in ``2 ** bits`` ranges, on storage that all executors share."""

    path: str
    bits: int
    filled: dict[str, set[int]] = field(default_factory=dict)  # ranges that have hashes, by name
    opened: dict = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"opened": {}}

    def write(self, name: str, part: int, values: np.ndarray) -> None:
        """Store one range, counts in as few bytes as they need; a repeated task puts the same file in place of the first."""
        if values.dtype == np.uint32:
            values = values.astype(np.min_scalar_type(values.max(initial=0)))
        url = urlparse(self.path)
        if url.scheme in ("", "file"):
            os.makedirs(url.path, exist_ok=True)
            passing = f"{url.path}/.{uuid.uuid4().hex}.npy"
            np.save(passing, values)
            os.replace(passing, f"{url.path}/{name}-{part}.npy")
            return
        from pyarrow.fs import FileSystem

        store, base = FileSystem.from_uri(self.path)
        store.create_dir(base)
        with store.open_output_stream(f"{base}/{name}-{part}.npy") as out:
            np.save(out, values)

    def read(self, name: str, part: int) -> np.ndarray:
        """One range, mapped into memory; from other stores than a file system a copy of it."""
        if (name, part) not in self.opened:
            url = urlparse(self.path)
            path = f"{url.path}/{name}-{part}.npy"
            if url.scheme not in ("", "file"):
                from pyarrow.fs import FileSystem

                store, base = FileSystem.from_uri(self.path)
                with store.open_input_stream(f"{base}/{name}-{part}.npy") as source, tempfile.NamedTemporaryFile(suffix=".npy", delete=False) as copy:
                    shutil.copyfileobj(source, copy)
                path = copy.name
            self.opened[name, part] = np.load(path, mmap_mode="r").view(np.ndarray)
        return self.opened[name, part]

    def part_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, name: str, hashes: np.ndarray, values: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
        """For each hash: whether it is stored, and its values (0 if it isn't)."""
        order = np.argsort(hashes)
        ordered = hashes[order]
        there = np.zeros(len(hashes), bool)
        found = [np.zeros(len(hashes)) for _ in values]
        starts, sizes = groups(self.part_of(ordered))
        for a, b in zip(starts, starts + sizes):
            part = int(self.part_of(ordered[a:a + 1])[0])
            known = self.read(name, part) if part in self.filled.get(name, ()) else ()
            if not len(known):
                continue
            at = np.minimum(np.searchsorted(known, ordered[a:b]), len(known) - 1)
            there[a:b] = known[at] == ordered[a:b]
            for f, v in zip(found, values):
                np.multiply(self.read(v, part)[at], there[a:b], out=f[a:b])
        out = [np.empty_like(f) for f in (there, *found)]
        for o, f in zip(out, (there, *found)):
            o[order] = f
        return out[0], out[1:]


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, an end (hash 0) after each text, and where each text's tokens begin."""
    t = Texts(column)
    starts, hashes = t.lower_words()
    first = t.first_word(starts)
    borders = first + np.arange(t.rows + 1)
    tokens = np.zeros(borders[-1], np.uint64)
    word = np.ones(len(tokens), bool)
    word[borders[1:] - 1] = False
    tokens[word] = np.maximum(hashes, np.uint64(1))
    return tokens, borders


def _packed(values: np.ndarray) -> bytes:
    """The numbers' bytes, all first bytes before all second ones, so that small or equal numbers compress to little."""
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: pa.Buffer, kind: type) -> np.ndarray:
    with pa.input_stream(packed, "zstd") as source:
        planes = np.frombuffer(source.read(), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


@contextmanager
def _short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries made and run inside delete their shuffle files when they end, so the passes of a training don't pile them up."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def _sums(keys: np.ndarray, values: Sequence[np.ndarray], counts: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Sorted distinct keys, how often each stands there (or the sum of its ``counts``) and the sums of its values."""
    columns = [*([] if counts is None else [counts]), *values]
    if columns:
        order = np.argsort(keys)
        keys = keys[order]
    else:
        keys = np.sort(keys)
    starts, sizes = groups(keys)
    sums = [np.add.reduceat(c[order], starts) if len(starts) else c for c in columns]
    return keys[starts], *([sizes] if counts is None else []), *sums


def _summed(docs: DataFrame, entries_of: Callable, folder: ArrayFolder, name: str, store: Callable, text: str) -> np.ndarray:
    """Count each hash over all texts, sum the values that come with it, and hand each range of hashes to ``store``.

    ``entries_of`` gives a slice's hashes and any columns of values. ``store``
    gets the range's number, its sorted hashes, their counts and their sums,
    and returns a few figures; their sums over all ranges come back.
    ``folder`` learns which ranges ``name`` has.
    """
    def send(batches):
        held = []
        for batch in slices(batches, text, LOOKUP_BYTES):
            held.append(entries_of(batch.column(text)))
            if sum(len(h[0]) for h in held) > GATHERED_WORDS:
                yield deal(held)
                held = []
        if held:
            yield deal(held)

    def deal(held):
        keys, *values = map(np.concatenate, zip(*held))
        held.clear()
        keys, *sums = _sums(keys, values)
        starts, sizes = groups(folder.part_of(keys))
        rows = [(int(folder.part_of(keys[a:a + 1])[0]), _packed(np.diff(keys[a:b], prepend=np.uint64(0))),
                 _packed(np.concatenate([x[a:b] for x in sums]).astype(np.float32))) for a, b in zip(starts, starts + sizes)]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))],
                                          names=["bucket", "keys", "sums"])

    def merge(batches):
        held, current = [], None
        for batch in batches:
            for bucket, keys, sums in zip(*(batch.column(c) for c in ("bucket", "keys", "sums"))):
                if bucket.as_py() != current and held:
                    yield figures(current, held)
                    held = []
                current, hashes = bucket.as_py(), np.cumsum(_unpacked(keys.as_buffer(), np.uint64), dtype=np.uint64)
                held.append((hashes, *_unpacked(sums.as_buffer(), np.float32).reshape(-1, len(hashes)).astype(float)))
        if held:
            yield figures(current, held)

    def figures(bucket, held):
        keys, counts, *values = map(np.concatenate, zip(*held))
        return pa.RecordBatch.from_arrays([pa.array([bucket]), pa.array([[float(x) for x in store(bucket, *_sums(keys, values, counts))]])],
                                          names=["part", "figures"])

    with _short_lived_shuffles(docs.sparkSession):
        rows = (docs.select(text).mapInArrow(send, "bucket int, keys binary, sums binary")
                .repartition(buckets(docs) // BUCKETS_A_PARTITION, "bucket").sortWithinPartitions("bucket")
                .mapInArrow(merge, "part long, figures array<double>")).collect()  # one row for each range
    folder.filled[name] = {r["part"] for r in rows}
    return np.sum([r["figures"] for r in rows], axis=0) if rows else np.zeros(8)


def _how_many(counts: np.ndarray) -> list[int]:
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)]


def _discounts(some: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and 3 or more, from how many have counts 1 to 4."""
    n = np.maximum(some, 1)
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0, *(np.clip(k - (k + 1) * y * n[k] / n[k - 1], 0.1 * k, 0.95 * k) for k in (1, 2, 3))])


# Context of a text's first token, a hash that no pair has.
START = np.uint64(1)


def _chained(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Hash of what stands before each token and the token itself."""
    return mix(mix(before + np.uint64(0x9E3779B97F4A7C15)) + tokens)


def _pairs(tokens: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each token and its predecessor, and of the two tokens before; a text's first token has an end before it and START as its context."""
    pairs = _chained(np.roll(tokens, 1), tokens)  # an end stands last in each text
    contexts = np.roll(pairs, 1)
    contexts[borders[:-1]] = START
    return pairs, contexts


def _discounted(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts - discounts[np.minimum(counts, 3).astype(int)]


@dataclass
class TrigramModel:
    """A counted model; its arrays lie in ``folder``."""

    folder: ArrayFolder
    tokens: int = 0
    distinct: int = 0
    triple_discounts: np.ndarray | None = None
    pair_discounts: np.ndarray | None = None
    pairs: float = 0
    word_discounts: np.ndarray | None = None
    free_words: float = 1

    def triple_counts(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Training count of each token after the two before it."""
        return self.folder.find("triple", _chained(contexts, tokens), ["triple-count"])[1][0]

    def log_probabilities(self, column: pa.Array) -> np.ndarray:
        """Log10 probability of every token after the two before it, an end after each text included."""
        return self._scored(column)[3]

    def score(self, column: pa.Array) -> tuple[np.ndarray, ...]:
        """Tokens, known tokens, base score and model score of each text."""
        borders, *figures = self._scored(column)
        return np.diff(borders), *(row_sums(x, borders) for x in figures)

    def _scored(self, column: pa.Array) -> tuple[np.ndarray, ...]:
        tokens, borders = _tokens(column)
        pairs, contexts = _pairs(tokens, borders)
        words, place = np.unique(tokens, return_inverse=True)
        there, (count, predecessors, total, free) = self.folder.find("word", words, ["word-count", "word-before", "word-total", "word-free"])
        base = np.log10((count + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))
        word = _discounted(predecessors, self.word_discounts) / max(self.pairs, 1) + self.free_words / (self.distinct + 1)

        # Each pair is looked up once, for itself and as the context of the next token; START comes last.
        met, (found, followed, left) = self.folder.find("pair", np.append(pairs, START), ["pair-before", "pair-count", "pair-free"])
        before = np.roll(place, 1)
        pair = _discounted(found[:-1], self.pair_discounts) / np.maximum(total, 1)[before] + np.where(there, free, 1)[before] * word[place]

        context = np.arange(-1, len(tokens) - 1)
        context[borders[:-1]] = len(tokens)
        triple = _discounted(self.triple_counts(contexts, tokens), self.triple_discounts) / np.maximum(followed, 1)[context]
        return borders, there[place], base[place], np.log10(triple + np.where(met, left, 1)[context] * pair)


def train(docs: DataFrame, text: str = "text") -> TrigramModel:
    """Count a model over whole texts, an end after each; a null text counts as empty.

    Three passes: triples, what each pair has of its triples, and what each
    word has of its pairs. A triple with count ``c`` is met ``c`` times, so
    ``1 / c`` at each place adds up to one for each distinct predecessor of a
    pair, and the discount over ``c`` to a context's free mass; pairs and
    words likewise. Without texts all words are equally likely.
    """
    folder = ArrayFolder(new_run_dir(docs.sparkSession, "ngrams"), max(1, buckets(docs).bit_length() - 1))
    model = TrigramModel(folder)

    def triples(column):
        tokens, borders = _tokens(column)
        return (_chained(_pairs(tokens, borders)[1], tokens),)

    def store_triples(part, keys, counts):
        folder.write("triple", part, keys)
        folder.write("triple-count", part, counts.astype(np.uint32))
        return _how_many(counts)

    def pairs(column):
        tokens, borders = _tokens(column)
        hashes, contexts = _pairs(tokens, borders)
        count = np.maximum(model.triple_counts(contexts, tokens), 1)
        discount = model.triple_discounts[np.minimum(count, 3).astype(int)] / count
        # A pair is the context of the next token, unless it ends a text; START is that of each text's first.
        free = np.roll(discount, -1)
        free[borders[1:] - 1] = 0
        first = discount[borders[:-1]]
        return np.append(hashes, np.full(len(first), START)), np.append(1 / count, np.zeros(len(first))), np.append(free, first)

    def store_pairs(part, keys, counts, predecessors, free):
        predecessors = np.rint(predecessors)
        folder.write("pair", part, keys)
        folder.write("pair-count", part, counts.astype(np.uint32))
        folder.write("pair-before", part, predecessors.astype(np.uint32))
        folder.write("pair-free", part, (free / counts).astype(np.float32))
        return _how_many(predecessors)

    def words(column):
        tokens, borders = _tokens(column)
        count, predecessors = folder.find("pair", _pairs(tokens, borders)[0], ["pair-count", "pair-before"])[1]
        count = np.maximum(count, 1)
        discount = model.pair_discounts[np.minimum(predecessors, 3).astype(int)]
        # Each token is the context of the next; the end of a text is that of the first token of another.
        return tokens, 1 / count, np.roll(predecessors / count, -1), np.roll(discount / count, -1)

    def store_words(part, keys, counts, predecessors, total, free):
        predecessors = np.rint(predecessors)
        folder.write("word", part, keys)
        folder.write("word-count", part, counts.astype(np.uint32))
        folder.write("word-before", part, predecessors.astype(np.uint32))
        folder.write("word-total", part, np.rint(total))
        folder.write("word-free", part, np.where(total > 0, free / np.maximum(total, 1), 1).astype(np.float32))
        return *_how_many(predecessors), predecessors.sum(), len(keys), counts.sum()

    model.triple_discounts = _discounts(_summed(docs, triples, folder, "triple", store_triples, text)[:4])
    model.pair_discounts = _discounts(_summed(docs, pairs, folder, "pair", store_pairs, text)[:4])
    *some, model.pairs, distinct, tokens = _summed(docs, words, folder, "word", store_words, text)[:7]
    model.distinct, model.tokens = int(distinct), int(tokens)
    model.word_discounts = _discounts(np.array(some))
    if model.pairs:
        held = np.array([some[0], some[1], model.distinct - some[0] - some[1]])
        model.free_words = float((model.word_discounts[1:] * held).sum() / model.pairs)
    return model


def score_texts(docs: DataFrame, model: TrigramModel, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Adds ``n_tokens``, ``n_known``, ``base_score`` (smoothed word counts) and ``score``, both log10 probabilities of the text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, lambda column: shared.value.score(column), "n_tokens long, n_known long, base_score double, score double", keep, text,
                     slice_bytes=LOOKUP_BYTES)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model of those outside the held-out fold."""
    docs = read_documents(spark, data_dir, "doc_id", "text")
    fold = doc_hash_remainder(F.col("doc_id"), FOLDS)
    model = train(docs.where(fold != HELD_OUT))
    return score_texts(docs, model, ["doc_id"]).select(
        "doc_id", (fold == HELD_OUT).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
