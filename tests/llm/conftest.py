"""Small made-up corpora with odd rows, shared by the operator tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, n_words string, extra array<int>"


def words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("ash birch cedar elm fir hazel larch maple oak pine rowan willow yew".split()) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="session")
def corpus() -> list[tuple]:
    """Invented texts: nulls, empty and very long ones, repeated rows and ids, shared passages, and a clashing column."""
    rng = random.Random(5)
    passage, long = words(rng, 60), words(rng, 9000)
    rows = [(i, words(rng, rng.randrange(1, 200)), f"s{i % 3}") for i in range(60)]
    rows += [(100 + i, f"{words(rng, 30)} {passage}\n{words(rng, i)}", "hot") for i in range(25)]
    rows += [(200, None, "hot"), (201, "", None), (202, " \n\t ", "hot"), (None, passage, None), (None, "é" * 300, "s1"), (203, long, "hot"),
             (204, long + " end", "s2"), (205, "ab" * 400, "s0"), (205, "ab" * 400, "s0"), (206, "Öl ÖL öl 日本語 " * 30, "s0"), (207, "It's, so… 'tis. a.b, 3. X! é. e\u0301, <|endoftext|>. <|ENDOFTEXT|> ?! ok?! Σς. İ, ...", "s0"), (3, passage.upper(), "s1")]
    return [(*r, "clash", [1]) for r in rows]


@pytest.fixture(scope="session")
def docs(spark, corpus, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(corpus, SCHEMA).repartition(5).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
