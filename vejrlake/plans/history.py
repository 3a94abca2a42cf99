"""What the daily report showed on any date, before and after late readings arrived.

Messages of one arrival day change a town-day's report only through the
minimum, maximum, cent sum and count that they add to it. Adding these up over
the arrival days gives every state that a refresh after each day leaves, in one
pass: a town-day has one row per arrival day, however many readings it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vejrlake.functions.aggregate import exact_mean
from vejrlake.plans.ingest import ingest_batch, refresh_touched, replace_rows
from vejrlake.plans.maintenance import INGEST_BATCH, new_store
from vejrlake.plans.store import ObservationStore
from vejrlake.sources.tables import Tables

_DAY = ["city_id", "report_date"]
_SHOWN = ["min_temp", "max_temp", "avg_temp"]
# Stands for the arrival date of readings stored before any message.
BEFORE = "0001-01-01"


def report_versions(parts: DataFrame) -> DataFrame:
    """Versions of the daily report from report parts.

    ``valid_from`` is the first date on which a version held, ``valid_to`` the
    one on which the next replaced it (null for the last). An arrival day that
    changes none of the three values starts no version.
    """
    by_day = parts.groupBy(*_DAY, F.coalesce("known_from", F.lit(BEFORE).cast("date")).alias("valid_from")).agg(
        F.min("min_temp").alias("lo"), F.max("max_temp").alias("hi"), F.sum("sum_cents").alias("s"), F.sum("n").alias("k"))
    in_order = Window.partitionBy(*_DAY).orderBy("valid_from")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = by_day.select(*_DAY, "valid_from", F.min("lo").over(so_far).alias("min_temp"), F.max("hi").over(so_far).alias("max_temp"),
                           F.sum("s").over(so_far).alias("_s"), F.sum("k").over(so_far).alias("_n")).withColumn("avg_temp", exact_mean("_s", "_n"))
    shown = F.struct(*_SHOWN)
    first = F.lag("valid_from").over(in_order).isNull()
    changed = states.withColumn("_new", first | ~F.lag(shown).over(in_order).eqNullSafe(shown)).where("_new")
    return changed.select(*_DAY, *_SHOWN, "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"))


def keep_versions(store: ObservationStore, touched: DataFrame) -> None:
    """Bring the stored versions of touched town-days up to date."""
    keys = store.stage(touched.select(*_DAY).distinct())
    months = {r[0] for r in keys.select(F.trunc("report_date", "month")).distinct().collect()}
    parts = store.read("report_parts", months).join(keys, _DAY, "left_semi")
    replace_rows(store, "daily_report_versions", months, keys, report_versions(parts))


def daily_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the daily report over the landed messages, stored as a table."""
    store = new_store(spark, data_dir, history=False, reports=False)
    with store.transaction():
        keep_versions(store, ingest_batch(store, Tables(spark, data_dir).raw_messages, INGEST_BATCH).touched)
    return store.read("daily_report_versions").select(*_DAY, "valid_from", "valid_to", *_SHOWN)


def maintain_reports(store: ObservationStore, raw: DataFrame, batch_id: int) -> None:
    """Ingest landed records of many arrival days at once.

    The reports end as a refresh after each arrival day would leave them, and
    the states of the daily report in between are kept as versions. Doing it
    again changes nothing.
    """
    with store.transaction():
        touched = ingest_batch(store, raw, batch_id).touched
        refresh_touched(store, touched)
        keep_versions(store, touched)


def incremental_report_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily report after the landed messages were applied in the order of their arrival days."""
    store = new_store(spark, data_dir)
    maintain_reports(store, Tables(spark, data_dir).raw_messages, INGEST_BATCH)
    return store.report("daily_report").select("report_date", "city_id", *_SHOWN)
