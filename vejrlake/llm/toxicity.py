"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up weights of single terms. A factorization machine also
gives each term a short vector, and the products of two terms' vectors score
the pair, so an insult next to the mention of a group weighs more than either
alone. Terms are the distinct lower-cased words of a text and their
beginnings, which carry over to forms not seen in training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vejrlake.llm.frames import doc_hash_remainder, map_texts, read_documents
from vejrlake.llm.textarrays import ALNUM, Texts, byte_hashes, row_sums

FACTORS = 4
PREFIX_BYTES = (4, 5)
# Labelled texts the model learns from, at most, of each label; a fixed sample by id hash.
TEXTS_PER_LABEL = 6_000
# Texts that must hold a term for the model to know it, unless it tells the label alone.
LEAST_TEXTS = 10
# Imagined texts that pull a term's log ratio to 0, and the ratio below which a term's weight starts at 0.
PRIOR_TEXTS = 5
LEAST_RATIO = 1.5
EPOCHS = 8
# Spread of the factors at the start.
SPREAD = 0.01
BATCH_TEXTS = 128
RATE = 0.05
FACTOR_RATE = 0.02
# Pull of weights towards 0: terms that only come along with telling ones, as in copies of one text, lose theirs.
SPARSITY = 2e-4
FACTOR_SPARSITY = 2e-4
FOLDS = 5


def distinct_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct terms of all texts as 32-bit hashes, text by text, and where each text's terms begin."""
    t = Texts(column)
    starts, ends = t.spans(ALNUM)
    sums, row = t.byte_sums(lower=True), np.repeat(np.arange(t.rows, dtype=np.uint64), np.diff(t.first_word(starts)))
    keys = []
    for size in (0, *PREFIX_BYTES):
        of = np.flatnonzero(ends - starts > size)
        a = starts[of]
        hashes = byte_hashes(sums, a, a + size if size else ends[of]) + np.uint64(size << 32)
        keys.append(row[of] << np.uint64(32) | hashes >> np.uint64(32))
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]])]
    borders = np.searchsorted(keys, np.arange(t.rows + 1, dtype=np.uint64) << np.uint64(32))
    return keys.astype(np.uint32), borders


@dataclass
class FactorizationMachine:
    """Bias, and for each known term (sorted hashes) its weight and factor vector."""

    bias: float
    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def known(self, terms: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the known terms among ``terms``, and each text's borders there."""
        if not len(self.terms):
            return np.zeros(0, np.int64), np.zeros_like(borders)
        place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        found = self.terms[place] == terms
        return place[found], np.concatenate([[0], np.cumsum(found)])[borders]

    def margins(self, place: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each text and its factor sums."""
        v = self.factors[place]
        sums = np.stack([row_sums(v[:, f], borders) for f in range(v.shape[1])], axis=1)
        pairs = (sums**2).sum(axis=1) - row_sums((v**2).sum(axis=1), borders)
        return self.bias + row_sums(self.weights[place], borders) + pairs / 2, sums

    def scores(self, terms: np.ndarray, borders: np.ndarray) -> np.ndarray:
        return _probability(self.margins(*self.known(terms, borders))[0])


def _probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit(texts: list[np.ndarray], labels: np.ndarray, seed: int = 0) -> FactorizationMachine:
    """Fit to texts' distinct terms.

    Rare terms that say little are left out. All others get factors, as a term that says
    nothing alone may tell the label beside another. Weights start from what a
    term's log ratio has beyond a limit, and AdaGrad steps on the log loss fit
    weights and factors, both labels weighing the same in total. Without texts
    of both labels the model is a bias.
    """
    if not len(texts) or labels.min() == labels.max():
        return FactorizationMachine(float(4 * np.sign(2 * labels[0] - 1)) if len(texts) else -4.0, np.zeros(0, np.uint32), np.zeros(0), np.zeros((0, FACTORS)))
    rng, share = np.random.default_rng(seed), labels.mean()
    terms, place = np.unique(np.concatenate(texts), return_inverse=True)
    counts = np.array([len(x) for x in texts])
    toxic = np.bincount(place, np.repeat(labels, counts), len(terms))
    clean = np.bincount(place, minlength=len(terms)) - toxic
    ratio = np.log((toxic + PRIOR_TEXTS * share) / share) - np.log((clean + PRIOR_TEXTS * (1 - share)) / (1 - share))
    excess = np.sign(ratio) * np.maximum(np.abs(ratio) - LEAST_RATIO, 0)
    chosen = (toxic + clean >= LEAST_TEXTS) | (excess != 0)
    model = FactorizationMachine(-2.0, terms[chosen], excess[chosen], rng.normal(0, SPREAD, (int(chosen.sum()), FACTORS)))
    places = [model.known(x, np.array([0, len(x)]))[0] for x in texts]
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    seen_w, seen_v, seen_b = np.full(len(model.weights), 1e-6), np.full(model.factors.shape, 1e-6), 1e-6
    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), BATCH_TEXTS):
            batch = order[at:at + BATCH_TEXTS]
            place = np.concatenate([places[i] for i in batch])
            counts = np.array([len(places[i]) for i in batch])
            margin, sums = model.margins(place, np.concatenate([[0], np.cumsum(counts)]))
            error = (_probability(margin) - labels[batch]) * weight[batch] / len(batch)
            each = np.repeat(error, counts)
            touched, local = np.unique(place, return_inverse=True)
            step = np.bincount(local, each, len(touched))
            seen_w[touched] += step**2
            rate = RATE / np.sqrt(seen_w[touched])
            moved = model.weights[touched] - rate * step
            model.weights[touched] = np.sign(moved) * np.maximum(np.abs(moved) - rate * SPARSITY, 0)
            own = np.repeat(sums, counts, axis=0) - model.factors[place]
            for f in range(FACTORS):
                step = np.bincount(local, each * own[:, f], len(touched))
                seen_v[touched, f] += step**2
                rate = FACTOR_RATE / np.sqrt(seen_v[touched, f])
                moved = model.factors[touched, f] - rate * step
                model.factors[touched, f] = np.sign(moved) * np.maximum(np.abs(moved) - rate * FACTOR_SPARSITY, 0)
            seen_b += error.sum() ** 2
            model.bias -= RATE * error.sum() / np.sqrt(seen_b)
    return model


def train(docs: DataFrame, labels: DataFrame, texts_per_label: int = TEXTS_PER_LABEL, text: str = "text") -> FactorizationMachine:
    """Learn from labelled documents outside the held-out fold.

    At most ``texts_per_label`` documents of each label are used, those with
    the smallest id hashes; null labels and ids are skipped, and a repeated id
    counts once.
    """
    usable = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").where(doc_hash_remainder(F.col("doc_id"), FOLDS) != 0)
    once = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = once.where("toxic = 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts_per_label).union(
        once.where("toxic = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts_per_label))
    chosen = docs.select("doc_id", text).join(F.broadcast(sample), "doc_id")

    def terms(column):
        found, borders = distinct_terms(column)
        return [pa.array([found[a:b].tobytes() for a, b in zip(borders[:-1], borders[1:])], pa.binary())]

    rows = map_texts(chosen, terms, "terms binary", ["doc_id", "toxic"], text).orderBy("doc_id", "terms").collect()
    return fit([np.frombuffer(r["terms"], np.uint32) for r in rows], np.array([r["toxic"] for r in rows], float))


def score_toxicity(docs: DataFrame, model: FactorizationMachine, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Adds ``score``, how likely a text is toxic, and ``predicted``, 1 from a score of 0.5.

    Null and empty texts have no terms and get the score of the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(column):
        scores = shared.value.scores(*distinct_terms(column))
        return [scores, (scores >= 0.5).astype(np.int32)]

    return map_texts(docs, score, "score double, predicted int", keep, text)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; ``held_out`` marks those whose labels were not learned."""
    docs = read_documents(spark, data_dir, "doc_id", "text")
    model = train(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"))
    return score_toxicity(docs, model, ["doc_id"]).select(
        "doc_id", (doc_hash_remainder(F.col("doc_id"), FOLDS) == 0).alias("held_out"), "score", "predicted")
