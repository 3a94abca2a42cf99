"""The training-corpus pipeline: from raw documents to packed token sequences.

Each stage takes the documents that the stage before kept and returns them in
the same columns; the last returns pieces of packed sequences. Results are
written between stages, so a stage that fails or loses executors starts from
files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vejrlake.llm import decontamination, packing, simhash, suffixes, tokens, toxicity
from vejrlake.llm.frames import numbered, stored
from vejrlake.llm.sharing import BROADCAST_ROWS
from vejrlake.operators.joins import small_side


def _kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``judge`` returns, unchanged: columns named like its results are renamed for the time."""
    hidden = {c: f"_column_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    return judge(docs.withColumnsRenamed(hidden)).select(*[F.col(hidden.get(c, c)).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _kept(docs, lambda rows: toxicity.score_toxicity(rows, model).where("predicted = 0"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    rows = numbered(docs, "_row")
    groups = simhash.near_duplicate_groups(rows, keep=["_row"])
    first = stored(groups.groupBy("group_fingerprint").agg(F.min_by("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("_row")), "survivors")
    return rows.join(small_side(first.select("_row"), BROADCAST_ROWS), "_row", "left_semi").select(*docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the long strings that stand in the corpus more than once."""
    clean = suffixes.remove_repeated_strings(docs, whole_characters=True, keep=[c for c in docs.columns if c != "text"])
    text = F.col("clean_bytes").cast("string")
    return clean.withColumns({"text": text, "n_chars": F.length(text).cast("long")}).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _kept(docs, lambda rows: decontamination.find_benchmark_text(rows, benchmark).where("NOT contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as pieces of full token sequences."""
    return packing.pack_documents(docs, tokens.tokenizer_text())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", cut_repeated_strings),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``, each written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
