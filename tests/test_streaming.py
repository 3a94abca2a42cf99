"""Streams over a landed topic equal their batch counterparts, also after a failed batch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import as_rows, data_dir
from vejrlake.plans import feeds, maintenance
from vejrlake.session import new_run_dir
from vejrlake.sources.tables import Tables
from vejrlake.streaming import ingest, latest, relay


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def topic(spark, small):
    """The raw message table re-landed as three ordered record files (three micro-batches)."""
    path = new_run_dir(spark, "topic")
    (Tables(spark, small).raw_messages.repartitionByRange(3, "src_partition", "src_offset")
     .sortWithinPartitions("src_partition", "src_offset").write.parquet(path))
    return path


NON_ID = ["id", "recorded_at", "temperature_celsius", "wind_speed_ms", "weather_status", "time_imputed",
          "recorded_date"]


def _by_name(readings, towns):
    named = readings.join(towns.select(F.col("id").alias("city_id"), F.col("name")), "city_id")
    return as_rows(named.select(*NON_ID, "name").collect())


def test_stream_equals_batch_ingest(spark, small, topic):
    store = maintenance.new_store(spark, small, history=False)
    ingest.run_ingest(spark, topic, store, new_run_dir(spark, "ckpt"), max_files_per_trigger=1)
    batch_store = maintenance.new_store(spark, small, history=False)
    from vejrlake.plans.ingest import ingest_batch
    ingest_batch(batch_store, Tables(spark, small).raw_messages, 0)
    assert _by_name(store.message_readings(), store.towns()) == _by_name(batch_store.message_readings(),
                                                                         batch_store.towns())
    counts = store.read("batch_counts").collect()
    assert sum(r.received for r in counts) == Tables(spark, small).raw_messages.count()
    assert all(r.received >= 1 for r in counts) and len(counts) == 3


class Interrupt(Exception):
    pass


def test_restart_after_written_batch_loses_and_duplicates_nothing(spark, small, topic):
    store = maintenance.new_store(spark, small, history=False)
    ckpt = new_run_dir(spark, "ckpt")

    def stop_after_second(result):
        if result.batch_id == 1:
            raise Interrupt("interrupted after writing")

    query = ingest.start_ingest(spark, topic, store, ckpt, max_files_per_trigger=1, after_batch=stop_after_second)
    with pytest.raises(Exception):
        query.awaitTermination()
    ingest.run_ingest(spark, topic, store, ckpt, max_files_per_trigger=1)
    clean = maintenance.new_store(spark, small, history=False)
    ingest.run_ingest(spark, topic, clean, new_run_dir(spark, "ckpt"), max_files_per_trigger=1)
    assert _by_name(store.message_readings(), store.towns()) == _by_name(clean.message_readings(), clean.towns())
    rejects = store.read("rejects")
    assert rejects.count() == rejects.select("message_id").distinct().count() == clean.read("rejects").count()
    names = store.towns().groupBy("name").count()
    assert names.filter("count > 1").count() == 0


def test_latest_stream_equals_batch_newest(spark, small, topic):
    table = new_run_dir(spark, "latest")
    latest.start_latest(spark, topic, table, new_run_dir(spark, "ckpt"), max_files_per_trigger=1).awaitTermination()
    from vejrlake.operators import messages as msg
    accepted = msg.accepted_readings(msg.classify_messages(Tables(spark, small).raw_messages))
    expected = latest.newest_per_town(accepted)
    assert as_rows(latest.read_latest(spark, table).collect()) == as_rows(expected.collect())


def test_relay_stream_forwards_valid_json(spark, small, topic):
    out = new_run_dir(spark, "relay")
    relay.start_relay(spark, topic, out, new_run_dir(spark, "ckpt"), max_files_per_trigger=1).awaitTermination()
    expected = feeds.relay_valid_json(spark, small).filter("passed").select("message_id", "value")
    assert as_rows(relay.read_forwarded(spark, out).collect()) == as_rows(expected.collect())
    dropped = spark.read.parquet(f"{out}/dropped").agg(F.sum("dropped")).first()[0]
    assert dropped == feeds.relay_valid_json(spark, small).filter("NOT passed").count()
