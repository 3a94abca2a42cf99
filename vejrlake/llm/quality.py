"""Line-first quality rules: clean line by line, then reject texts that lose too much.

Each line is judged on its own: does it end like a sentence, is it a
navigation bar, is it a known boilerplate phrase, is it mostly symbols, did it
stand earlier in the text? Lines that fail are removed, and a text that keeps
less than a given share of its words is rejected. Text-wide counts (repeated
three-word windows, length) reject the plainly unusable ones first.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vejrlake.llm.frames import map_texts, read_documents
from vejrlake.llm.textarrays import SPACED, Texts, covered, mix, ranges, row_sums, window_hashes

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Share of a text's words that must be left once failing lines are gone.
MIN_KEPT_SHARE = 0.5
# A line of fewer words must end like a sentence.
HEADING_WORDS = 8

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
SENTENCE_ENDS = np.zeros(256, bool)
SENTENCE_ENDS[list(b".!?:;,\"')]")] = True
SENTENCE_ENDS[0x80:] = True  # marks of other scripts; a letter there isn't held against a line
NAVIGATION = np.zeros(256, bool)
NAVIGATION[list(b"|>/<")] = True

# Phrases of page furniture rather than text.
BOILERPLATE = re.compile(
    rb"all rights reserved|accept (?:all )?cookies|cookie policy|privacy policy|terms of (?:use|service)"
    rb"|enable javascript|click here|read more|sign up for|subscribe to our|log ?in to|lorem ipsum|skip to content"
    rb"|share (?:this|on)|follow us", re.I)

RESULTS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
           "n_kept_words long, kept boolean")


def repeated_words(words: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a ``size``-word window found twice or more in their own text."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    starts = ranges(first[:-1], counts)
    keys = mix(window_hashes(words, size)[starts] + np.repeat(np.arange(len(counts), dtype=np.uint64), counts))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(words), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    hit = starts[twice[at] == keys]
    return covered(len(words), hit, hit + size)


def judge_lines(docs: DataFrame, min_words: int = MIN_WORDS, max_repeat_percent: int = MAX_REPEAT_PERCENT,
                min_kept_share: float = MIN_KEPT_SHARE, with_text: bool = False,
                keep: Sequence[str] | None = None, text: str = "text") -> DataFrame:
    """Quality counts of each text, and whether it is kept.

    ``base_failed`` marks texts of fewer than ``min_words`` words or with more
    than ``max_repeat_percent`` of them in repeated three-word windows;
    ``n_kept_words`` counts the words on lines that pass, and ``kept`` is the
    verdict. ``with_text`` adds ``clean_text``, the lines that pass. A null or
    empty text has no words and isn't kept. Every row is judged by its own
    text alone, so repeated rows get equal results.
    """
    def judge(column):
        t = Texts(column)
        starts, ends = t.spans(SPACED)
        words, first = t.hashes(starts, ends), t.first_word(starts)
        n_words = np.diff(first)
        points = SPACED[t.data] & ((t.data & 0xC0) != 0x80)
        symbol_at = SYMBOLS[t.data]

        line_ends = np.union1d(np.flatnonzero(t.data == 10), t.offsets[1:] - 1)
        line_starts = np.concatenate([[0], line_ends[:-1] + 1])
        row = np.searchsorted(t.offsets, line_ends, side="right") - 1
        a, b = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
        filled = b > a
        keys = mix(t.hashes(line_starts, line_ends) + row.astype(np.uint64))
        earlier = np.ones(len(keys), bool)
        earlier[np.unique(keys, return_index=True)[1]] = False
        repeated = earlier & filled

        size = b - a
        final = t.data[np.where(filled, ends[np.minimum(b, len(ends)) - 1] - 1, 0)] if len(ends) else np.zeros(len(row), np.uint8)
        line_borders = np.append(line_starts, len(t.data))
        marks = row_sums(symbol_at, line_borders)
        bars = row_sums(NAVIGATION[t.data], line_borders)
        fails = repeated | (size < HEADING_WORDS) & ~SENTENCE_ENDS[final] | (bars >= 2) & (4 * bars >= size) | (2 * marks > size)
        for m in BOILERPLATE.finditer(t.data):
            fails[np.searchsorted(line_ends, m.start())] |= size[np.searchsorted(line_ends, m.start())] < 4 * HEADING_WORDS
        passed = np.bincount(row, weights=np.where(fails, 0, size), minlength=t.rows).astype(np.int64)

        repeats = row_sums(repeated_words(words, first, 3), first)
        failed = (n_words < min_words) | (100 * repeats > max_repeat_percent * n_words)
        out = [n_words, row_sums(points, t.offsets), row_sums(symbol_at, t.offsets),
               np.bincount(row, weights=repeated, minlength=t.rows).astype(np.int64), repeats, failed, passed,
               ~failed & (passed >= min_kept_share * n_words)]
        if with_text:
            lines: list[list[str]] = [[] for _ in range(t.rows)]
            for i in np.flatnonzero(~fails):
                lines[row[i]].append(t.data[line_starts[i]:line_ends[i]].tobytes().decode())
            out.append(pa.array(["\n".join(x) for x in lines]))
        return out

    return map_texts(docs, judge, RESULTS + ", clean_text string" * with_text, keep, text)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line rules and text-wide counts of every document."""
    return judge_lines(read_documents(spark, data_dir, "doc_id", "text"), keep=["doc_id"])
