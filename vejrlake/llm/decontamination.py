"""Benchmark decontamination: Wu-Manber search for benchmark passages.

Patterns are windows of consecutive benchmark words. The search looks at the
last two words of a possible window: a shift table tells how far the window
can move on before any pattern could end there, so most places are never
looked at. Where the shift is zero, the pair's bucket names the patterns that
end so, and comparing all words confirms an occurrence. Many stretches of text
are searched side by side, each with its own place.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

from vejrlake.llm.frames import read_documents
from vejrlake.llm.textarrays import ALNUM, Texts, covered, mix, ranges, slices

WINDOW_WORDS = 10
# Benchmark items searched for in one pass over a slice; more items take more passes.
ITEMS_PER_BLOCK = 50_000
# Words in each of the stretches searched side by side.
STRETCH = 512
TABLE_BITS = 18

RESULTS = "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"


def _pairs(words: np.ndarray) -> np.ndarray:
    """Hash of each word with the one before it."""
    before = np.concatenate([np.zeros(1, np.uint64), words[:-1]])
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + words)


class Patterns:
    """Shift table and suffix buckets for patterns of one length."""

    def __init__(self, windows: dict[tuple[int, ...], set[str]], length: int):
        self.length = length
        self.words = np.array(list(windows), np.uint64).reshape(-1, length)
        self.items = [sorted(x) for x in windows.values()]
        self.step = length - 1 if length > 1 else 1
        shift = np.full(1 << TABLE_BITS, self.step, np.int64)
        for end in range(min(1, length - 1), length):
            np.minimum.at(shift, self._slot(self._ending(self.words, end)), length - 1 - end)
        self.shift = shift
        suffix = self._ending(self.words, length - 1)
        self.order = np.argsort(suffix, kind="stable")
        self.suffix = suffix[self.order]

    @staticmethod
    def _slot(pairs: np.ndarray) -> np.ndarray:
        return (pairs >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def _ending(self, words: np.ndarray, end: int) -> np.ndarray:
        if self.length == 1:
            return mix(words[:, 0])
        return mix(words[:, end - 1] * np.uint64(0x9E3779B97F4A7C15) + words[:, end])

    def search(self, words: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence: first word and pattern."""
        suffix = mix(words) if self.length == 1 else pairs
        shifts = self.shift[self._slot(suffix)]
        at = np.arange(self.length - 1, len(words), STRETCH)
        stop = np.minimum(at + STRETCH, len(words))
        ends = []
        while len(at):
            shift = shifts[at]
            ends.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        end = np.concatenate(ends) if ends else np.zeros(0, np.int64)
        low, high = (np.searchsorted(self.suffix, suffix[end], side=s) for s in ("left", "right"))
        first = np.repeat(end - self.length + 1, high - low)
        pattern = self.order[ranges(low, high - low)]
        for k in range(self.length):
            same = words[first + k] == self.words[pattern, k]
            first, pattern = first[same], pattern[same]
        return first, pattern


def compile_patterns(items: list[Row], window: int) -> list[Patterns]:
    """Patterns of a block of benchmark items, by length: an item shorter than a window is one pattern."""
    by_length: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item in items:
        t = Texts(pa.array([item["text"]], pa.string()))
        words = t.hashes(*t.spans(ALNUM), lower=True).tolist()
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            by_length[size][tuple(words[i:i + size])].add("" if item["item_id"] is None else str(item["item_id"]))
    return [Patterns(windows, length) for length, windows in sorted(by_length.items())]


def _blocks(benchmark: DataFrame) -> Iterator[list[Row]]:
    block: list[Row] = []
    for row in benchmark.select("item_id", "text").toLocalIterator():
        block.append(row)
        if len(block) == ITEMS_PER_BLOCK:
            yield block
            block = []
    yield block


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, keep: list[str] | None = None,
                        text: str = "text") -> DataFrame:
    """Words of each text that stand in a passage shared with a benchmark.

    Adds ``n_words``, ``n_hit`` (words inside an occurrence of ``window``
    consecutive words of an item), ``n_items``, ``items_sha256`` (of the
    items' ids, sorted as text and joined by commas) and ``contaminated``.
    Words are runs of letters and digits without regard to ASCII case. A null
    or empty text has no words; an item without words matches nothing, and one
    without an id counts as the id ``''``. Benchmarks of any size are sent to
    the workers in blocks of bounded size, each a step of the same pass.
    """
    names = [f.name for f in T._parse_datatype_string(RESULTS).fields]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in names]
    blocks = [docs.sparkSession.sparkContext.broadcast(compile_patterns(b, window)) for b in _blocks(benchmark)]
    current = docs.select(*dict.fromkeys([*kept, text]))
    found_so_far = "_hit_words array<int>, _hit_items array<string>"

    def step(block, begun: bool, last: bool, through: list[str]):
        def run(batches):
            for batch in slices(batches, text):
                t = Texts(batch.column(text))
                starts, ends = t.spans(ALNUM)
                words, first = t.hashes(starts, ends, lower=True), t.first_word(starts)
                pairs = _pairs(words)
                hit, items = np.zeros(len(words), bool), defaultdict(set)
                if begun:
                    for row, (at, ids) in enumerate(zip(batch.column("_hit_words").to_pylist(), batch.column("_hit_items").to_pylist())):
                        hit[first[row] + np.array(at, np.int64)] = True
                        items[row].update(ids)
                for p in block.value:
                    at, pattern = p.search(words, pairs)
                    row = np.searchsorted(first, at, side="right") - 1
                    inside = at + p.length <= first[row + 1]
                    hit |= covered(len(words), at[inside], at[inside] + p.length)
                    for r, q in set(zip(row[inside].tolist(), pattern[inside].tolist())):
                        items[r].update(p.items[q])
                ids = [sorted(items[r]) if r in items else [] for r in range(t.rows)]
                if last:
                    n_hit = np.array([hit[a:b].sum() for a, b in zip(first[:-1], first[1:])], np.int64)
                    made = [np.diff(first), n_hit, np.array([len(x) for x in ids], np.int64),
                            [hashlib.sha256(",".join(x).encode()).hexdigest() for x in ids], n_hit > 0]
                else:
                    made = [pa.array([np.flatnonzero(hit[a:b]) for a, b in zip(first[:-1], first[1:])], pa.list_(pa.int32())),
                            pa.array(ids, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays([batch.column(c) for c in through] + [pa.array(a) for a in made],
                                                 names=through + (names if last else ["_hit_words", "_hit_items"]))
        return run

    for i, block in enumerate(blocks):
        last = i == len(blocks) - 1
        through = kept if last else list(dict.fromkeys([*kept, text]))
        schema = T.StructType([current.schema[c] for c in through] + T._parse_datatype_string(RESULTS if last else found_so_far).fields)
        current = current.mapInArrow(step(block, i > 0, last, through), schema)
    return current


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in a benchmark passage."""
    return find_benchmark_text(read_documents(spark, data_dir, "doc_id", "text"),
                               spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"), keep=["doc_id"])
