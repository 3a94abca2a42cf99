"""Join helpers: size-checked broadcast of dimensions and dense ordered numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vejrlake.session import ensure_checkpoint_dir

# Largest dimension (in rows) shipped to every executor instead of shuffling the fact.
BROADCAST_MAX_ROWS = 200_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; stops reading after ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` hinted for broadcast when its row count is proven small, else unchanged.

    Beyond the bound the join stays a shuffle join, which adaptive execution
    may still turn into a broadcast from runtime sizes.
    """
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def dense_numbering(df: DataFrame, order_by: Sequence[str], start: int, name: str = "seq") -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order_by`` order, without a global window.

    Rows are range-partitioned and sorted within partitions; each row's place
    in its partition comes from ``monotonically_increasing_id`` (whose low 33
    bits count rows within a partition). The tagged rows are checkpointed so
    the per-partition counts and the numbering see the same partitioning, then
    each partition's offset (one number per partition) is added.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cols = [F.col(c) for c in order_by]
    tagged = (df.repartitionByRange(*cols)
              .sortWithinPartitions(*cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = {r["_part"]: r["count"] for r in tagged.groupBy("_part").count().collect()}
    offsets, running = [], 0
    for part in range(max(sizes) + 1 if sizes else 0):
        offsets.append(running)
        running += sizes.get(part, 0)
    if not offsets:
        return tagged.drop("_part", "_mono").withColumn(name, F.lit(None).cast("bigint"))
    offset_of = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("_part") + 1)
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (tagged.withColumn(name, F.lit(int(start)).cast("bigint") + offset_of + local + F.lit(1))
            .drop("_part", "_mono"))

