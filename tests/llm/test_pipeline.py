"""The pipeline's filtering stages: which documents go, and that the others stay as they are."""

from __future__ import annotations

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, score string, predicted int, n_words string, contaminated string"
ITEM = "the quick brown fox jumps over the lazy dog while nine small birds look on"
# Invented texts; the last columns have the names of the stages' own results.
ROWS = [(i, text, "s", "mine", 7, None, "own") for i, text in enumerate([
    "a clean text about ships and harbours", None, "", f"Quiz: {ITEM.upper()}!", "you are a grumblefoot and a liar", "a clean text about ships and harbours"])]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("pipeline"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(f"{path}/documents.parquet")
    return path


def test_contaminated_documents_go_and_others_stay_unchanged(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [r for r in ROWS if r[0] != 3]
    assert corpus_pipeline.drop_contaminated(spark, docs.limit(0), folder).count() == 0


def test_toxic_documents_go_and_others_stay_unchanged(spark, folder, tmp_path):
    texts = [(100 + i, f"{'you grumblefoot' if i % 2 else 'a calm harbour'} number {i}", "s", "mine", 7, None, "own") for i in range(200)]
    docs = spark.createDataFrame(ROWS + texts, SCHEMA)
    spark.createDataFrame([(r[0], r[0] % 2) for r in texts], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = {r[0]: tuple(r) for r in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()}
    assert {r[0] for r in texts if not r[0] % 2} <= set(kept) and not {r[0] for r in texts if r[0] % 2} & set(kept)
    assert all(kept[r[0]] == r for r in ROWS + texts if r[0] in kept)


def test_one_near_duplicate_stays(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    # Null and empty texts share the fingerprint of no words.
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 3, 4]
