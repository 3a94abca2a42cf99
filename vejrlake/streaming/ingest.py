"""Continuous message ingest with Structured Streaming.

The source is the landed message topic (a folder of record files, or Kafka with
the connector). Each micro-batch runs the same repeatable steps as a batch
ingest (``vejrlake.plans.ingest.ingest_batch``) inside ``foreachBatch``:
validate and quarantine, register new towns, append readings, record the batch
size. All of a batch, refreshed reports included, becomes visible at once.
Source positions are tracked in the query's checkpoint; a batch replayed after
a failure finds its messages stored, so nothing is stored twice. Late messages are stored under their
own reading time; there is no watermark, because nothing may be dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vejrlake.plans.ingest import BatchResult, ingest_batch, refresh_touched
from vejrlake.plans.store import ObservationStore
from vejrlake.sources.messages import message_stream

AfterBatch = Callable[[BatchResult], None]


def batch_writer(store: ObservationStore, refresh: bool = False,
                 after_batch: AfterBatch | None = None) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function: ingest the batch, optionally refresh touched reports.

    ``after_batch`` runs after the batch is fully written (for monitoring).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        with store.transaction():
            result = ingest_batch(store, batch, int(batch_id))
            if refresh and result.received:
                refresh_touched(store, result.touched)
        if after_batch is not None:
            after_batch(result)
    return write


def start_ingest(spark: SparkSession, source: str | DataFrame, store: ObservationStore, checkpoint: str,
                 refresh: bool = False, max_files_per_trigger: int | None = None,
                 available_now: bool = True, processing_time: str | None = None,
                 after_batch: AfterBatch | None = None) -> StreamingQuery:
    """Start the ingest stream from a landed-records folder (or a ready streaming frame).

    ``available_now`` consumes everything present and stops; otherwise a
    ``processing_time`` trigger keeps the stream running. A slow trigger makes
    fewer, larger batches and therefore fewer files per partition.
    """
    stream = message_stream(spark, source, max_files_per_trigger) if isinstance(source, str) else source
    writer = (stream.writeStream
              .foreachBatch(batch_writer(store, refresh, after_batch))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_ingest(spark: SparkSession, source: str, store: ObservationStore, checkpoint: str,
               refresh: bool = False, max_files_per_trigger: int | None = None) -> None:
    """Consume every record currently in ``source`` and return when done."""
    query = start_ingest(spark, source, store, checkpoint, refresh, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
