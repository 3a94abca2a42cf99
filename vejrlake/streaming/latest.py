"""Each town's newest accepted reading, kept current as messages stream in.

A streaming aggregation keeps one ``max_by`` value per exact town text in the
state store (checkpointed, so it survives a restart); every micro-batch emits
the towns it changed ("update" mode) and ``foreachBatch`` merges them into a
table keyed by town. A late message wins only if its reading time is later;
ties go to the higher message id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vejrlake import schemas as S
from vejrlake.operators import messages as msg
from vejrlake.session import ensure_checkpoint_dir
from vejrlake.sources.messages import message_stream
from vejrlake.sources.tables import conform

LATEST = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("message_id", T.LongType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("temperature_celsius", S.TEMP),
    T.StructField("wind_speed_ms", S.TEMP),
    T.StructField("weather_status", T.StringType()),
])

_FIELDS = ["message_id", "recorded_at", "temperature_celsius", "wind_speed_ms", "weather_status"]


def newest_per_town(accepted: DataFrame) -> DataFrame:
    """Newest reading per town text: latest ``recorded_at``, ties to the highest message id."""
    best = (accepted.groupBy("city")
            .agg(F.max_by(F.struct(*_FIELDS), F.struct("recorded_at", "message_id")).alias("r")))
    return best.select("city", *[F.col(f"r.{c}").alias(c) for c in _FIELDS])


def _versions(spark: SparkSession, table_path: str) -> DataFrame:
    schema = T.StructType([*LATEST.fields, T.StructField("version", T.LongType())])
    return spark.read.schema(schema).parquet(table_path)


def _newest(spark: SparkSession, table_path: str, before: int | None = None) -> DataFrame:
    """The complete table of the last batch (before batch ``before``)."""
    versions = _versions(spark, table_path)
    if before is not None:
        versions = versions.where(F.col("version") < before)
    last = versions.agg(F.max("version")).first()[0]
    return conform(versions.where(F.col("version") == F.lit(last)), LATEST)


def _merge_into(table_path: str):
    """Write the whole table anew for each batch, from the version before: a crash while writing loses nothing."""
    def merge(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        ensure_checkpoint_dir(spark)
        changed = conform(updates, LATEST).checkpoint(eager=True)
        if changed.isEmpty():
            return
        current = _newest(spark, table_path, before=batch_id)
        merged = current.join(changed.select("city"), "city", "left_anti").unionByName(changed)
        merged.write.mode("overwrite").parquet(f"{table_path}/version={int(batch_id)}")
    return merge


def start_latest(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the latest-reading stream writing to ``table_path`` (created empty if new)."""
    spark.createDataFrame([], LATEST).write.mode("ignore").parquet(f"{table_path}/version=-1")
    accepted = msg.accepted_readings(msg.classify_messages(message_stream(spark, source, max_files_per_trigger)))
    writer = (newest_per_town(accepted).writeStream.outputMode("update")
              .foreachBatch(_merge_into(table_path))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_latest(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest reading of each town after the last complete batch."""
    return _newest(spark, table_path)
