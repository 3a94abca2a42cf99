"""Operators that read their input several times give every document once, even if the cores change in between."""

from __future__ import annotations

import pytest

from tests.conftest import as_rows
from vejrlake.llm import recompression, suffixes
from vejrlake.session import new_run_dir

SPLITS = "spark.sql.leafNodeDefaultParallelism"


@pytest.mark.parametrize("remove", [recompression.remove_repeated_passages, suffixes.remove_repeated_strings])
def test_more_cores_between_planning_and_running(spark, docs, remove):
    path = new_run_dir(spark, "many-files")
    docs.repartition(40).write.parquet(path)
    expected = as_rows(remove(spark.read.parquet(path)).collect())
    try:
        spark.conf.set(SPLITS, 2)
        planned = remove(spark.read.parquet(path))
        spark.conf.set(SPLITS, 16)
        assert as_rows(planned.collect()) == expected and len(expected) == docs.count()
    finally:
        spark.conf.unset(SPLITS)


def test_rows_that_come_from_no_file(spark, corpus, docs):
    made = spark.createDataFrame(corpus, docs.schema)
    assert as_rows(recompression.remove_repeated_passages(made).collect()) == as_rows(recompression.remove_repeated_passages(docs).collect())
