"""Whole Arrow batches of texts as numpy arrays: bytes, words and rolling hashes.

The language-data operators work on millions of words per second and core by
treating a slice of a batch as one byte array: word borders come from a byte
class table, and any run of bytes or words gets its 64-bit hash from two
entries of a prefix sum. Python objects are made per document, never per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; a longer text forms a slice of its own.
SLICE_BYTES = 1 << 20

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

# Byte classes: words divided by ASCII white space, and words of letters and digits
# (every byte of a non-ASCII character counts as a letter).
SPACED = np.ones(256, bool)
SPACED[list(SPACES)] = False
ALNUM = np.zeros(256, bool)
ALNUM[ord("0"):ord("9") + 1] = ALNUM[ord("A"):ord("Z") + 1] = ALNUM[ord("a"):ord("z") + 1] = ALNUM[0x80:] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# Bytes hashed at once where words come in order: their prefix sums stay in a core's cache.
HASHED_BYTES = 1 << 16

_SPACED_TABLE, _LOWER_TABLE = SPACED.tobytes(), LOWER.tobytes()
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, extended when a longer array comes."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            def table(b: int) -> np.ndarray:
                out = np.full(max(n, 1 << 16), b, np.uint64)
                out[0] = 1
                return np.cumprod(out, dtype=np.uint64)
            self.up, self.down = table(self.base), table(self.inverse)
        return self.up[:n], self.down[:n]


_BYTE_POWERS = Powers(0x9E3779B97F4A7C15)
_WORD_POWERS = Powers(0xC2B2AE3D27D4EB4F)


def prefix_sums(values: np.ndarray, powers: Powers = _WORD_POWERS) -> np.ndarray:
    """Prefix sums of a polynomial hash, for ``span_hashes``."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers.get(len(values))[0], out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: Powers = _WORD_POWERS) -> np.ndarray:
    """Hash of each span ``[start, end)``; equal contents give equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers.get(len(sums))[1][starts])


class Texts:
    """The texts of a few rows as one byte array, each followed by one space."""

    def __init__(self, column: pa.Array):
        joined = pc.binary_join_element_wise(pc.fill_null(column, "").cast(pa.large_string()), pa.scalar("", pa.large_string()),
                                             pa.scalar(" ", pa.large_string()))
        n = len(joined)
        self.offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:joined.offset + n + 1]
        raw = joined.buffers()[2]
        self.data = (np.frombuffer(raw, np.uint8) if raw else np.zeros(0, np.uint8))[self.offsets[0]:self.offsets[-1]]
        self.offsets = self.offsets - self.offsets[0]
        self.rows = n

    def spans(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each word, a word being a run of bytes in the class ``letters``."""
        inside = letters[self.data].view(np.int8)
        edges = np.flatnonzero(np.diff(inside, prepend=np.int8(0)))
        return edges[::2], edges[1::2]

    def first_word(self, starts: np.ndarray) -> np.ndarray:
        """Index of each row's first word, and the number of words at the end."""
        return np.searchsorted(starts, self.offsets)

    def byte_sums(self, lower: bool = False) -> np.ndarray:
        return prefix_sums(_BYTE_VALUES[LOWER[self.data] if lower else self.data], _BYTE_POWERS)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """64-bit hash of each byte span."""
        return span_hashes(self.byte_sums(lower), starts, ends, _BYTE_POWERS)

    def lower_words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and lower-case hash of each word between ASCII white space, as ``spans`` and ``hashes`` give them, in less time."""
        raw = self.data.tobytes()
        inside = np.frombuffer(raw.translate(_SPACED_TABLE), np.bool_)  # a space stands last
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        if len(inside) and inside[0]:
            edges = np.append(0, edges)
        starts, ends = edges[::2], edges[1::2]
        data = np.frombuffer(raw.translate(_LOWER_TABLE), np.uint8)
        out = np.empty(len(starts), np.uint64)
        cuts = np.append(np.searchsorted(starts, np.arange(0, len(data), HASHED_BYTES)), len(starts))
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                first = starts[a]
                sums = prefix_sums(_BYTE_VALUES.take(data[first:ends[b - 1]]), _BYTE_POWERS)
                out[a:b] = span_hashes(sums, starts[a:b] - first, ends[a:b] - first, _BYTE_POWERS)
        return starts, out

    def row_bytes(self, row: int) -> memoryview:
        """The bytes of one text."""
        return self.data[self.offsets[row]:self.offsets[row + 1] - 1].data


def byte_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte spans from ``Texts.byte_sums``."""
    return span_hashes(sums, starts, ends, _BYTE_POWERS)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive values."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    starts = np.arange(n)
    return span_hashes(prefix_sums(words), starts, starts + size)


def word_hash(word: str) -> int:
    """The hash ``Texts.hashes`` gives to one word."""
    t = Texts(pa.array([word]))
    return int(t.hashes(np.array([0]), np.array([len(t.data) - 1]))[0])


def release_memory() -> None:
    """Give freed memory back to the system: Spark keeps idle workers, and the next stage's need room."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``size`` bytes of text, so memory doesn't follow the batch size."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, end - start)
            start = end
    release_memory()


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` (``count`` values) for each pair, joined."""
    total = int(counts.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(starts - before, counts)


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``length`` places lie in any of the spans ``[start, end)``."""
    depth = np.zeros(length + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, ends, -1)
    return np.cumsum(depth[:-1]) > 0


def row_sums(values: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring ``borders``."""
    sums = np.zeros(len(values) + 1, np.int64 if values.dtype.kind in "biu" else np.float64)
    np.cumsum(values, out=sums[1:])
    return sums[borders[1:]] - sums[borders[:-1]]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` consecutive values, from running minima of blocks of that width."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])
