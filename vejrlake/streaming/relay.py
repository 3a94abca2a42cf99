"""Streaming relay and landing of the message topic.

``start_relay`` forwards every record whose bytes are one valid UTF-8 JSON
value to a downstream folder and counts the dropped ones per micro-batch.
``start_landing`` copies delivered records (position, arrival time, bytes)
unchanged into a Parquet folder with the exactly-once file sink.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vejrlake.functions.jsontext import json_ok
from vejrlake.operators.layout import keep_computed
from vejrlake.sources.messages import delivered_records, message_stream

FORWARDED = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("batch_id", T.LongType()),
])
DROPPED = T.StructType([
    T.StructField("dropped", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def _relay_batch(out: str):
    def relay(batch: DataFrame, batch_id: int) -> None:
        # The check is deterministic, so a cached copy (recomputed if an executor is lost) suffices.
        flagged = keep_computed(batch.select("message_id", "value", json_ok("value").alias("passed")))
        flagged = flagged.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            bid = F.lit(int(batch_id)).cast("bigint").alias("batch_id")
            (flagged.filter("passed").select("message_id", "value", bid)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(f"{out}/forwarded"))
            (flagged.filter("NOT passed").agg(F.count(F.lit(1)).alias("dropped")).select("dropped", bid)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(f"{out}/dropped"))
        finally:
            flagged.unpersist()
    return relay


def start_relay(spark: SparkSession, source: str, out: str, checkpoint: str,
                max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Forward valid-JSON records to ``out/forwarded`` and dropped counts to ``out/dropped``.

    Each batch writes its own ``batch_id`` partition, so a replayed batch
    replaces its output instead of duplicating it.
    """
    for sub, schema in (("forwarded", FORWARDED), ("dropped", DROPPED)):
        spark.createDataFrame([], schema).write.mode("ignore").partitionBy("batch_id").parquet(f"{out}/{sub}")
    writer = (message_stream(spark, source, max_files_per_trigger).writeStream
              .foreachBatch(_relay_batch(out)).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_forwarded(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(FORWARDED).parquet(f"{out}/forwarded").select("message_id", "value")


def start_landing(spark: SparkSession, source: str, out: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Land delivered records unchanged (``message_id, received_at, value``) with the file sink."""
    writer = (delivered_records(message_stream(spark, source, max_files_per_trigger))
              .writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
