"""The message topic as landed records: position, arrival time and bytes.

Records carry ``message_id = src_partition * 2^40 + src_offset``, so the id is
the source position and doubles as a replay-safe reading id. On a cluster with
the Kafka connector the same columns come from ``kafka_message_stream``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vejrlake.schemas import RAW_MESSAGES
from vejrlake.sources.tables import conform

POSITION_BITS = 40


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """All landed records of a message folder, as a batch."""
    return conform(spark.read.schema(RAW_MESSAGES).parquet(path), RAW_MESSAGES)


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed records as an unbounded stream with the declared record schema.

    New files in the folder become new micro-batches; the consumed files are
    tracked in the query's checkpoint, so a restart resumes where it stopped.
    """
    reader = spark.readStream.schema(RAW_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def kafka_message_stream(spark: SparkSession, servers: str, topic: str,
                         starting_offsets: str = "earliest") -> DataFrame:
    """The same record columns from a Kafka topic (needs the Kafka connector on the classpath)."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(
        (F.col("partition").cast("bigint") * F.lit(1 << POSITION_BITS) + F.col("offset")).alias("message_id"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("received_at"),
        F.col("value"),
    )


def delivered_records(raw: DataFrame) -> DataFrame:
    """Position, arrival time and bytes of every delivered record, nothing parsed."""
    return raw.select("message_id", "received_at", "value")
