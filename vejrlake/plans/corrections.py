"""Corrections of what a store already holds: readings, towns and quarantined messages.

Each correction is one transaction. It rewrites only the files that hold a row
concerned, then brings the reports of the town-days and months concerned to
what the readings now give. Doing it again finds nothing left to do.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vejrlake.operators import messages as msg
from vejrlake.operators import towns as tw
from vejrlake.operators.joins import small_side
from vejrlake.plans.ingest import BatchResult, ingest_batch, refresh_touched, store_accepted
from vejrlake.plans.maintenance import INGEST_BATCH, new_store
from vejrlake.plans.store import ObservationStore, report_parts
from vejrlake.schemas import STATUSES
from vejrlake.sources.tables import Tables

# An absent temperature arrives as 0 Kelvin.
NOT_SENT = Decimal("-273.00")
LATER_STATUSES = ("Sleet", "Unknown")


def _recount(store: ObservationStore, keys: DataFrame) -> None:
    """Make the report parts of some town-days anew from their readings, then the reports."""
    keys = store.stage(keys.select("city_id", "report_date").distinct())
    dates = keys.agg(F.collect_set("report_date")).first()[0]
    if not dates:
        return
    months = {d.replace(day=1) for d in dates}
    of_days = store.town_readings(dates).join(small_side(keys.withColumnRenamed("report_date", "recorded_date")), ["city_id", "recorded_date"], "left_semi")
    others = store.read("report_parts", months).join(small_side(keys), ["city_id", "report_date"], "left_anti")
    old = [f for f in store.live_files("report_parts") if f.part in months]
    store.swap("report_parts", old, others.unionByName(report_parts(of_days, "batch_id").select(*others.columns)))
    refresh_touched(store, keys, corrected=True)


def clear_missing_temperatures(store: ObservationStore) -> DataFrame:
    """Make stored temperatures of exactly -273 degrees null.

    Returns ``city_id, report_date, repaired``: how many distinct readings of a
    town-day were changed.
    """
    spoiled = F.col("temperature_celsius") == NOT_SENT
    found = store.stage(store.town_readings().where(spoiled).groupBy("city_id", F.col("recorded_date").alias("report_date"))
                        .agg(F.count_distinct("source", "id").alias("repaired")))
    with store.transaction():
        store.rewrite("readings", lambda rows: rows.where(spoiled),
                      lambda rows: rows.withColumn("temperature_celsius", F.when(spoiled, None).otherwise(F.col("temperature_celsius"))))
        _recount(store, found)
    return found


def repair_missing_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The town-days spoiled by temperatures that were never sent, with their reports after the repair."""
    store = new_store(spark, data_dir)
    found = clear_missing_temperatures(store)
    return found.join(store.report("daily_report"), ["city_id", "report_date"]).select(
        "city_id", "report_date", "repaired", "min_temp", "max_temp", "avg_temp")


def merge_variants(store: ObservationStore) -> DataFrame:
    """Merge towns whose names differ only by case, padding or Unicode form into the one with the lowest id.

    Readings move to the town that stays, once each even if they were linked
    to several of the merged towns. Later messages under a merged name reach
    it, too. Returns ``city_id, name, kept_city_id, readings`` of the towns
    removed.
    """
    removed = store.stage(tw.variant_groups(store.towns()))
    ids = small_side(removed.select("city_id", "kept_city_id"))
    if removed.isEmpty():
        return removed.withColumn("readings", F.lit(0).cast("bigint"))
    moving = store.stage(store.town_readings().select("source", "id", "city_id", "recorded_date").join(ids, "city_id"))
    counts = moving.groupBy("city_id").agg(F.count_distinct("source", "id").alias("readings"))
    kept_ids = small_side(removed.select(F.col("kept_city_id").alias("city_id")).distinct())
    of_kept = store.stage(store.town_readings().join(kept_ids, "city_id", "left_semi").select("source", "id", "city_id", "recorded_date"))

    # A reading linked to several towns of a group stays with the town kept, else with the lowest id.
    linked = moving.unionByName(of_kept.withColumn("kept_city_id", F.col("city_id")))
    first = linked.groupBy("source", "id", "kept_city_id").agg(F.min("city_id").alias("_first"))
    again = store.stage(moving.join(first, ["source", "id", "kept_city_id"]).where("city_id > _first")
                        .select("source", "id", "city_id", F.lit(True).alias("of_town")).distinct())

    def move(rows: DataFrame) -> DataFrame:
        rest = rows.join(small_side(again), ["source", "id", "city_id", "of_town"], "left_anti").join(ids, "city_id", "left")
        return rest.withColumn("city_id", F.when(F.col("of_town"), F.coalesce("kept_city_id", "city_id")).otherwise(F.col("city_id")))

    old_rows = store.report("daily_report").join(ids, "city_id", "left_semi").select("city_id", "report_date")
    extremes = store.report("monthly_extremes")
    named = [extremes.select(F.col(c).alias("city_id"), F.col("report_month").alias("report_date")).join(ids, "city_id", "left_semi")
             for c in ("min_city_id", "max_city_id")]
    days = [rows.select("city_id", F.col("recorded_date").alias("report_date")) for rows in (moving, of_kept, moving.withColumn("city_id", F.col("kept_city_id")))]
    touched = old_rows
    for more in named + days:
        touched = touched.unionByName(more)
    touched = store.stage(touched.distinct())
    with store.transaction():
        store.rewrite("readings", lambda rows: rows.where("of_town").join(ids, "city_id", "left_semi"), move)
        store.replace("towns", store.read("towns").join(ids.withColumnRenamed("city_id", "id"), "id", "left_anti"))
        store.append("town_aliases", removed)
        _recount(store, touched)
    return removed.join(counts, "city_id", "left").withColumn("readings", F.coalesce("readings", F.lit(0)).cast("bigint"))


def merge_town_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed messages, then merge towns registered under variants of one name."""
    store = new_store(spark, data_dir)
    ingest_batch(store, Tables(spark, data_dir).raw_messages, INGEST_BATCH)
    return merge_variants(store).select("city_id", "name", "kept_city_id", "readings")


def delete_towns(store: ObservationStore, city_ids: Sequence[int]) -> None:
    """Delete towns with their readings, daily rows and the monthly extremes that name them; status means stay."""
    ids = [int(i) for i in city_ids]
    with store.transaction():
        for table, columns in {"towns": ["id"], "town_aliases": ["kept_city_id"], "readings": ["city_id"], "report_parts": ["city_id"],
                               "daily_report": ["city_id"], "monthly_extremes": ["min_city_id", "max_city_id"]}.items():
            gone = F.lit(False)
            for c in columns:
                gone = gone | F.coalesce(F.col(c).isin(ids), F.lit(False))
            store.rewrite(table, lambda rows, gone=gone: rows.where(gone), lambda rows, gone=gone: rows.where(~gone))


def replay_rejects(store: ObservationStore, batch_id: int, added_statuses: Sequence[str] = LATER_STATUSES) -> BatchResult:
    """Judge quarantined messages again with more weather statuses accepted and store those that pass now.

    A message leaves the quarantine in the same step in which its reading
    appears. The others stay, with the reason that applies now.
    """
    rejects = store.read("rejects")
    old = store.live_files("rejects")
    judged = store.stage(msg.judged_messages(rejects.select("message_id", "received_at", "value"), (*STATUSES, *added_statuses)))
    passed = judged.where("reject_reason IS NULL")
    with store.transaction():
        n = passed.count()
        if n:
            store_accepted(store, passed, batch_id, n)
        left = judged.where("reject_reason IS NOT NULL").select("message_id", "reject_reason")
        store.swap("rejects", old, rejects.drop("reject_reason").join(left, "message_id"))
    return BatchResult(store, batch_id, n)


def replay_quarantine(spark: SparkSession, data_dir: str, added_statuses: tuple[str, ...] = LATER_STATUSES) -> DataFrame:
    """The readings that reach the store once more weather statuses are accepted."""
    store = new_store(spark, data_dir, history=False, reports=False)
    ingest_batch(store, Tables(spark, data_dir).raw_messages, INGEST_BATCH)
    return replay_rejects(store, INGEST_BATCH + 1, added_statuses).accepted.select(
        "id", "city_id", "recorded_at", "temperature_celsius", "wind_speed_ms", "weather_status", "time_imputed", "recorded_date")


def withdraw(store: ObservationStore, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """Take back the readings of messages that arrived from ``since`` on and before ``until``, for good.

    Returns ``city_id, report_date, withdrawn`` for each town-day that loses a reading.
    """
    inside = ((F.col("source") == "message") & (F.col("received_at") >= F.lit(since).cast("timestamp_ntz"))
              & (F.col("received_at") < F.lit(until).cast("timestamp_ntz")))
    gone = store.stage(store.readings().where(inside).select(F.col("id").alias("message_id"), "city_id", "recorded_date"))
    lost = store.stage(gone.groupBy("city_id", F.col("recorded_date").alias("report_date")).agg(F.count(F.lit(1)).alias("withdrawn")))
    with store.transaction():
        if store.rewrite("readings", lambda rows: rows.where(inside), lambda rows: rows.where(~F.coalesce(inside, F.lit(False)))):
            store.append("withdrawn", gone)
            _recount(store, lost)
    return lost


def withdraw_messages(spark: SparkSession, data_dir: str, since: dt.datetime = dt.datetime(2024, 6, 10),
                      until: dt.datetime = dt.datetime(2024, 6, 12)) -> DataFrame:
    """Ingest and report the landed messages, then withdraw those that arrived in a window of time (UTC)."""
    store = new_store(spark, data_dir)
    refresh_touched(store, ingest_batch(store, Tables(spark, data_dir).raw_messages, INGEST_BATCH).touched)
    lost = withdraw(store, since, until)
    days = ["city_id", "report_date"]
    left = store.read("report_parts").groupBy(*days).agg(F.sum("readings").alias("remaining"))
    return (lost.join(left, days, "left").join(store.report("daily_report"), days, "left")
            .select(*days, "withdrawn", F.coalesce("remaining", F.lit(0)).cast("bigint").alias("remaining"), "min_temp", "max_temp", "avg_temp"))
