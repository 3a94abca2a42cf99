"""License scan: which licence notices a text holds.

A notice counts as found where a stretch of words about as long as the notice
holds at least a given share of its distinct words (containment), among them
those that tell its licence from others. Stretches
begin at every word and run across line breaks, as notices are mostly
published in wrapped lines. The search is an exact set-similarity join of all
stretches with the notices: words are ordered by how rare they are in the
corpus, and a stretch can only reach the threshold if it holds one of a
notice's few rarest words (prefix filter), if the text has enough words
(length filter) and enough of them still to come in that order (positional
filter). The stretches that are left are compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vejrlake.llm.frames import map_texts, read_documents
from vejrlake.llm.textarrays import ALNUM, Texts, word_hash

# Short phrases that name a licence wherever their words stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Licence notices in their usual wording, with the label each one proves.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]

CONTAINMENT = 0.8
# Places of rare words whose surroundings are compared at once.
HITS_AT_ONCE = 10_000

RESULTS = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def _hashes(text: str) -> list[int]:
    t = Texts(pa.array([text]))
    return [int(h) for h in t.hashes(*t.spans(ALNUM), lower=True)]


def word_counts(docs: DataFrame, words: Sequence[int], text: str = "text") -> dict[int, int]:
    """How often each of a few words (given by hash) stands in the corpus."""
    known = np.array(sorted(set(words)), np.uint64)

    def count(column):
        t = Texts(column)
        found = t.hashes(*t.spans(ALNUM), lower=True)
        at = np.minimum(np.searchsorted(known, found), len(known) - 1)
        return np.unique(at[known[at] == found], return_counts=True)

    counts = map_texts(docs, count, "word long, n long", keep=[], text=text).groupBy("word").agg(F.sum("n").alias("n"))
    return {int(known[r["word"]]): r["n"] for r in counts.collect()}


@dataclass
class Notice:
    """A notice's distinct words as ranks, rarest first, how many of them a stretch needs, and a stretch's length.

    ``telling`` words are those that the label names, such as ``nc`` or a
    version number; without them a stretch may belong to another licence.
    """

    label: str
    words: np.ndarray
    telling: set[int]
    need: int
    width: int


class NoticeIndex:
    """Notices as word sets, found through their rarest words."""

    def __init__(self, notices: Sequence[tuple[str, str]], counts: Mapping[int, int], threshold: float):
        lists = [(label, _hashes(text)) for label, text in notices]
        order = sorted({w for _, words in lists for w in words}, key=lambda w: (counts.get(w, 0), w))
        rank = {w: i for i, w in enumerate(order)}
        by_hash = np.argsort(np.array(order, np.uint64))
        self.hashes, self.ranks = np.array(order, np.uint64)[by_hash], by_hash
        self.notices = [Notice(label, np.array(sorted({rank[w] for w in words})), {rank[w] for w in {*_hashes(label)} & {*words} - {*_hashes("0")}},
                               math.ceil(threshold * len(set(words)) - 1e-9), math.ceil(len(words) / threshold)) for label, words in lists]

    def ranked(self, words: np.ndarray) -> np.ndarray:
        """Rank of each word, -1 for those in no notice."""
        if not len(self.hashes):
            return np.full(len(words), -1)
        near = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[near] == words, self.ranks[near], -1)

    def matches(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """For each notice: its label, the texts with a stretch that reaches the threshold, and the containment there."""
        ranks = self.ranked(words)
        known = np.flatnonzero(ranks >= 0)
        for notice in self.notices:
            prefix = notice.words[:len(notice.words) - notice.need + 1]
            hits = known[np.isin(ranks[known], prefix)]
            row = np.searchsorted(first, hits, side="right") - 1
            long = first[row + 1] - first[row] >= notice.need
            hits, row = hits[long], row[long]
            for at in range(0, len(hits), HITS_AT_ONCE):
                shares = self._best(notice, ranks, first, hits[at:at + HITS_AT_ONCE], row[at:at + HITS_AT_ONCE])
                found = shares > 0
                yield notice.label, row[at:at + HITS_AT_ONCE][found], shares[found]

    def _best(self, notice: Notice, ranks: np.ndarray, first: np.ndarray, hits: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Highest containment among the stretches around each hit, 0 if none reaches the threshold."""
        around = hits[:, None] + np.arange(1 - notice.width, notice.width)
        inside = (around >= first[row][:, None]) & (around < first[row + 1][:, None])
        near = np.where(inside, ranks[np.clip(around, 0, len(ranks) - 1)], -1)
        before = np.searchsorted(notice.words, ranks[hits])
        left = np.flatnonzero(before + (near >= ranks[hits][:, None]).sum(axis=1) >= notice.need)
        near, shares = near[left], np.zeros(len(hits))
        shared, told = np.zeros((len(left), notice.width), np.int64), np.ones((len(left), notice.width), bool)
        for word in notice.words.tolist():
            sums = np.cumsum(np.pad(near == word, ((0, 0), (1, 0))), axis=1)
            present = sums[:, notice.width:] > sums[:, :-notice.width]
            shared += present
            if word in notice.telling:
                told &= present
        most = np.where(told, shared, 0).max(axis=1, initial=0)
        shares[left] = np.where(most >= notice.need, most / len(notice.words), 0)
        return shares


def scan_licenses(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, phrases: Mapping[str, str] = PHRASES,
                  threshold: float = CONTAINMENT, keep: Sequence[str] | None = None, text: str = "text") -> DataFrame:
    """Licences named or noted in each text.

    Adds ``n_words``, the places of the ``phrases`` (``n_base``,
    ``first_word``, ``last_word``, ``base_labels``), ``labels`` (those of
    phrases and notices) and ``score``: the best containment found, 1 for a
    phrase, 0 if nothing was found. Words are runs of letters and digits
    without regard to ASCII case. A null or empty text has no words and no
    labels. Repeated rows are each judged alike.
    """
    index = NoticeIndex(notices, word_counts(docs, [w for _, n in notices for w in _hashes(n)], text), threshold)
    wanted = [(np.array(_hashes(p), np.uint64), label) for p, label in phrases.items()]

    def scan(column):
        t = Texts(column)
        starts, ends = t.spans(ALNUM)
        words, first = t.hashes(starts, ends, lower=True), t.first_word(starts)
        n_base = np.zeros(t.rows, np.int64)
        low, high = np.full(t.rows, np.iinfo(np.int64).max), np.full(t.rows, -1)
        base: list[set[str]] = [set() for _ in range(t.rows)]
        for phrase, label in wanted:
            at = np.flatnonzero(words[:max(0, len(words) - len(phrase) + 1)] == phrase[0])
            for k in range(1, len(phrase)):
                at = at[words[at + k] == phrase[k]]
            row = np.searchsorted(first, at, side="right") - 1
            inside = at + len(phrase) <= first[row + 1]
            at, row = at[inside], row[inside]
            np.add.at(n_base, row, 1)
            np.minimum.at(low, row, at - first[row])
            np.maximum.at(high, row, at - first[row])
            for r in np.unique(row):
                base[r].add(label)
        labels, score = [set(b) for b in base], (n_base > 0).astype(float)
        for label, rows, shares in index.matches(words, first):
            np.maximum.at(score, rows, shares)
            for row in np.unique(rows):
                labels[row].add(label)
        none = n_base == 0
        return [np.diff(first), n_base, pa.array(low, mask=none), pa.array(high, mask=none),
                [",".join(sorted(b)) for b in base], [",".join(sorted(x)) for x in labels], score]

    return map_texts(docs, scan, RESULTS, keep, text)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licenses(read_documents(spark, data_dir, "doc_id", "text"), keep=["doc_id"])
