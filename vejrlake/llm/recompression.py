"""Removal of repeated passages, found by recompressing the token sequence.

Recompression replaces runs of one symbol, and pairs of a symbol from one half
of the alphabet with one from the other half, by new symbols. Names are hashes
of what they replace, so the same words get the same name in every document
and task without a common dictionary. What becomes of a word depends on its
neighbours alone; equal passages therefore have equal symbols inside, whatever
surrounds them. Documents that share no such symbol share no passage. In the
others, the windows around shared symbols are compared by all of their words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vejrlake.llm.frames import map_texts, numbered, read_documents
from vejrlake.llm.sharing import found_before, found_twice, groups, matching_places, split_by_match, with_found
from vejrlake.llm.textarrays import SPACED, Texts, covered, mix, ranges, row_sums, sliding_min, window_hashes

WINDOW_WORDS = 13
# Words that decide a symbol, its neighbours included; symbols that depend on more aren't used.
SYMBOL_WORDS = 5
# Words compared around a symbol: enough that unrelated texts hardly ever agree.
AROUND_WORDS = 8

_NONE = np.uint64(2**64 - 1)
_PLACE = np.uint64(2**32 - 1)


def name_symbols(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One round of recompression: symbols, and the span of words ``[low, high)`` that decides each.

    ``first`` has the index of each text's first word. A span that reaches
    beyond a text's edge shows that the symbol depends on being there.
    """
    if not len(words):
        return words, np.zeros(0, np.int64), np.zeros(0, np.int64)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    start, size = groups(mix(words + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    symbols = np.where(size > 1, mix(words[start] + size.astype(np.uint64)), words[start])
    low, high, row = start - 1, start + size + 1, row[start]
    left = mix(symbols) & np.uint64(1) == 0
    joins = np.append(left[:-1] & ~left[1:] & (row[1:] == row[:-1]), False)
    joined = np.append(False, joins[:-1])
    after = np.minimum(np.arange(1, len(symbols) + 1), len(symbols) - 1)
    before = np.maximum(np.arange(len(symbols)) - 1, 0)
    named = np.where(joins, mix(symbols * np.uint64(0x9E3779B97F4A7C15) + symbols[after]), symbols)
    # A symbol left alone depends on its neighbours' halves, and so on all that decides them.
    low = np.where(joins, low, np.minimum(low, low[before]))
    high = np.where(joins, high[after], np.maximum(high, high[after]))
    return named[~joined], low[~joined], high[~joined]


def shared_symbols(words: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """A hash for every ``size``-word window that it has in common with its neighbours: the words around its least symbol.

    Only symbols that the window decides alone count, so equal windows have
    equal hashes. A window without one has the hash of all its words.
    """
    symbols, low, high = name_symbols(words, first)
    fits = (high - low <= SYMBOL_WORDS) & (low >= 0)
    at = np.full(len(words), _NONE)
    np.minimum.at(at, low[fits], mix(symbols[fits]) & ~_PLACE | low[fits].astype(np.uint64))
    least = sliding_min(at, size - AROUND_WORDS + 1)[:max(0, len(words) - size + 1)]
    none = least == _NONE
    around = window_hashes(words, AROUND_WORDS)
    return np.where(none, window_hashes(words, size), around[np.where(none, 0, least & _PLACE).astype(np.int64)]) if len(least) else least


def _windows(t: Texts, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, first words, and start and row of every window inside a text."""
    starts, ends = t.spans(SPACED)
    words, first = t.hashes(starts, ends), t.first_word(starts)
    counts = np.maximum(np.diff(first) - size + 1, 0)
    return words, first, ranges(first[:-1], counts), np.repeat(np.arange(t.rows), counts)


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Texts without the passages that a document of smaller ``doc_id`` holds, too.

    A word goes if it lies in a window of ``size`` words (at least 8) that
    also starts in a document with a smaller id. Adds ``n_words``,
    ``n_removed`` and ``clean_text``, the other words joined by one space.
    Words are divided by ASCII white space. A null text has no words; rows
    without an id come after all others, and rows with equal ids leave each
    other alone. ``docs`` is a stored table, or is stored first.
    """
    if size < AROUND_WORDS:
        raise ValueError(f"windows need at least {AROUND_WORDS} words")
    results = ["n_words", "n_removed", "clean_text"]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in results]
    rows = numbered(docs.select(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("_rank"), F.col(text).alias("_text"), F.struct(*kept).alias("_kept")))

    def symbols_of(batch):
        if batch is None:
            return [None] * 2
        words, first, starts, row = _windows(Texts(batch.column("_text")), size)
        symbols = shared_symbols(words, first, size)[starts]
        new = np.append(np.ones(min(1, len(row)), bool), (symbols[1:] != symbols[:-1]) | (row[1:] != row[:-1]))
        return [mix(symbols[new]), batch.column("row").to_numpy()[row[new]]]

    def windows_of(batch):
        if batch is None:
            return [None] * 4
        words, first, starts, row = _windows(Texts(batch.column("_text")), size)
        symbols = mix(shared_symbols(words, first, size)[starts])
        found = batch.column("found")
        owner = np.repeat(np.arange(len(found)), np.diff(found.offsets.to_numpy()))
        salt = np.uint64(0x9E3779B97F4A7C15)
        shared = np.isin(symbols + row.astype(np.uint64) * salt, found.flatten().to_numpy().view(np.uint64) + owner.astype(np.uint64) * salt)
        starts, row = starts[shared], row[shared]
        return [window_hashes(words, size)[starts], batch.column("row").to_numpy()[row], batch.column("_rank").to_numpy()[row],
                (starts - first[row]).astype(np.int32)]

    none, some, hints = split_by_match(rows, matching_places(rows.select("row", "_text"), symbols_of, found_twice, "_text"), "passages")
    repeats = matching_places(some.select("row", "_rank", "_text").join(hints, "row"), windows_of, found_before, "_text")

    def rewrite(column, found):
        t = Texts(column)
        starts, ends = t.spans(SPACED)
        first = t.first_word(starts)
        at = found.flatten().to_numpy(zero_copy_only=False) + np.repeat(first[:-1], np.diff(found.offsets.to_numpy()))
        gone = covered(len(starts), at, at + size)
        # Each word that stays is followed by one space; the last one's is cut off.
        length = np.where(gone, 0, ends - starts + 1)
        out = t.data[ranges(starts, length)]
        sizes = row_sums(length, first)
        stops = np.cumsum(length)[length > 0] - 1
        out[stops] = 32
        borders = np.concatenate([[0], np.cumsum(sizes)])
        raw = out.tobytes()
        texts = [raw[a:max(a, b - 1)].decode() for a, b in zip(borders[:-1].tolist(), borders[1:].tolist())]
        return [np.diff(first), row_sums(gone, first), pa.array(texts, pa.string())]

    return map_texts(with_found(none, some, repeats), rewrite, "n_words long, n_removed long, clean_text string", ["_kept"], "_text", also="found").select(
        "_kept.*", *results)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    return remove_repeated_passages(read_documents(spark, data_dir, "doc_id", "text"), keep=["doc_id"]).select(
        "doc_id", "n_words", "n_removed", F.sha2("clean_text", 256).alias("kept_sha256"))
