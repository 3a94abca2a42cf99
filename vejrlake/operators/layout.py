"""Plan shaping: keep computed columns computed once, and spread CPU-heavy row work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_computed(df: DataFrame) -> DataFrame:
    """Pin the computed columns of ``df`` so later filters read them instead of recomputing them.

    Catalyst pushes a filter on a derived column below the projection that
    derives it, copying the (possibly expensive) expression into the filter.
    Passing the row through ``inline(array(struct(...)))`` - a one-row
    generator - leaves the values unchanged but stops that rewrite, so a JSON
    parse or Python check runs once per row however the result is filtered.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def spread_for_cpu(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it arrives in fewer partitions than that.

    Parsing and validating message bytes is CPU-bound; a small landed file or
    micro-batch read as one split would otherwise run in a single task. Large
    inputs already have more splits than cores and are left as they are (no
    shuffle), and so are streaming inputs, whose splits come from the source.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
