"""Connected components of a large graph, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vejrlake.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node reachable from it, ``root``, for every node on an edge.

    ``edges`` has ``a`` and ``b``. Each round links every node's larger
    neighbours to its smallest neighbour, then its smaller neighbours to their
    smallest, so paths shorten to stars in about log(length) rounds. Smallest
    neighbours are aggregates that combine before the shuffle, and a node with
    very many neighbours is a skewed join key that adaptive execution splits.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = current.union(current.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                            F.col("low").alias("b")).where("a <> b").distinct()
        current = small.checkpoint()
        state = tuple(current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before:
            return current.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
