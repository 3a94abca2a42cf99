"""Message ingest and report refresh as repeatable batch steps over an observation store.

``ingest_batch`` is what a micro-batch does and what a batch run does once:

1. one pass over the records: JSON check, decode, time resolution and
   validation, then one row per message id, kept in files for the next steps;
2. messages stored before, accepted or quarantined, are skipped, whichever
   batch brought them (only the files of the dates concerned are read);
3. unseen town names get dense ids after the largest one;
4. towns, readings, their report parts, rejects and the received count become
   visible together, so a batch that fails is stored not at all, and one that
   is replayed adds nothing.

``refresh_touched`` merges the stored report parts of the town-days a batch
touched: minimum, maximum, cent sum and count per town, day and status. No
reading is read again, however many a day already has.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vejrlake.functions.aggregate import exact_mean
from vejrlake.operators import messages as msg
from vejrlake.operators import reports as rp
from vejrlake.operators import towns as tw
from vejrlake.operators.joins import small_side
from vejrlake.plans.store import ObservationStore
from vejrlake.schemas import STATUSES


@dataclass
class BatchResult:
    """What a batch left in the store."""

    store: ObservationStore
    batch_id: int
    received: int

    @property
    def accepted(self) -> DataFrame:
        return self.store.read("readings", batch_id=self.batch_id).where("source = 'message'")

    @property
    def new_towns(self) -> DataFrame:
        return self.store.read("towns", batch_id=self.batch_id)

    @property
    def touched(self) -> DataFrame:
        """The town-days that the batch's readings belong to."""
        return self.store.read("report_parts", batch_id=self.batch_id).select("city_id", "report_date").distinct()


def _stored_ids(store: ObservationStore, recorded: list[dt.date], received: list[dt.date]) -> DataFrame | None:
    """Ids of messages that the store knows for these dates, as readings, rejects or withdrawn ones; None if it has no file there."""
    received = {d.replace(day=1) for d in received}
    ids = None
    for table, dates, column in (("readings", recorded, "id"), ("rejects", received, "message_id"), ("withdrawn", recorded, "message_id")):
        if any(f.part in dates for f in store.live_files(table)):
            rows = store.read(table, dates)
            rows = (rows.where("source = 'message'") if table == "readings" else rows).select(F.col(column).alias("message_id"))
            ids = rows if ids is None else ids.unionByName(rows)
    return ids


def not_stored(judged: DataFrame, before: DataFrame) -> DataFrame:
    """Messages whose id isn't among those stored ``before``.

    Files hold ids so densely that Spark would take many millions of them for a
    small side and send all to every task, so both sides are always shuffled.
    """
    return judged.join(before.hint("merge"), "message_id", "left_anti")


def store_accepted(store: ObservationStore, accepted: DataFrame, batch_id: int, expected: int | None = None) -> DataFrame:
    """Register the towns of accepted messages that have no id yet, then append the readings."""
    with store.transaction():
        known = store.town_names()
        largest = max(tw.max_town_id(store.towns()), tw.max_town_id(store.read("town_aliases").select(F.col("city_id").alias("id"))))
        unseen = tw.assign_ids(accepted, known, largest)
        if not unseen.isEmpty():
            store.append("towns", tw.new_town_rows(unseen), batch_id)
        return store.add_readings(tw.attach_city_ids(accepted.withColumnRenamed("message_id", "id"), store.town_names()), batch_id, expected=expected)


def ingest_batch(store: ObservationStore, raw: DataFrame, batch_id: int, statuses: tuple[str, ...] = STATUSES) -> BatchResult:
    """Validate one batch of raw records, register unseen towns and append readings and rejects."""
    judged = store.stage(msg.judged_messages(raw, statuses))
    received, recorded, arrived = judged.agg(F.sum("copies"), F.collect_set("recorded_date"), F.collect_set("received_date")).first()
    if received:
        with store.transaction():
            before = _stored_ids(store, recorded, arrived)
            new = judged if before is None else store.stage(not_stored(judged, before))
            store_accepted(store, new.where("reject_reason IS NULL"), batch_id, received if len(recorded) > 1 else None)
            store.append("rejects", new.where("reject_reason IS NOT NULL"), batch_id)
            if not any(f.batch_id == batch_id for f in store.live_files("batch_counts")):
                store.append("batch_counts", store.spark.createDataFrame([(received,)], "received bigint"), batch_id)
    return BatchResult(store, batch_id, received or 0)


def touched_keys(batch_readings: DataFrame) -> DataFrame:
    """Distinct (town, date) pairs of a batch's readings."""
    return batch_readings.select("city_id", F.to_date("recorded_at").alias("report_date")).distinct()


def daily_rows(parts: DataFrame, *keys: str) -> DataFrame:
    """Minimum, maximum and exact mean per town and date (and further ``keys``) from report parts."""
    merged = parts.groupBy("city_id", "report_date", *keys).agg(
        F.min("min_temp").alias("min_temp"), F.max("max_temp").alias("max_temp"), F.sum("sum_cents").alias("_s"), F.sum("n").alias("_n"))
    return merged.select("city_id", "report_date", *keys, "min_temp", "max_temp", exact_mean("_s", "_n").alias("avg_temp"))


def status_means(parts: DataFrame) -> DataFrame:
    """Exact mean temperature per month and status from report parts; null without temperatures."""
    merged = parts.where("weather_status IS NOT NULL").groupBy(F.trunc("report_date", "month").alias("report_month"), "weather_status").agg(
        F.sum("sum_cents").alias("_s"), F.sum("n").alias("_n"))
    return merged.select("report_month", "weather_status", exact_mean("_s", "_n").alias("avg_temp"))


def refresh_touched(store: ObservationStore, touched: DataFrame, corrected: bool = False) -> bool:
    """Refresh daily rows of touched town-days, then status means and extremes of touched months.

    ``touched`` holds readings or pairs of ``city_id`` and ``report_date``. All
    else keeps its stored values, and so does a month's status or extreme for
    which no temperature is stored; where readings were ``corrected`` or taken
    away, such rows go instead. Returns False (and changes nothing) when
    nothing was touched.
    """
    keys = store.stage(touched if "report_date" in touched.columns else touched_keys(touched))
    dates = keys.agg(F.collect_set("report_date")).first()[0]
    if not dates:
        return False
    months = {d.replace(day=1) for d in dates}
    parts = store.read("report_parts", months)
    with store.transaction():
        of_days = parts.where(F.col("report_date").isin(dates)).join(small_side(keys), ["city_id", "report_date"], "left_semi")
        replace_rows(store, "daily_report", months, keys, daily_rows(of_days))
        means = store.stage(status_means(parts))
        known = means.where("avg_temp IS NOT NULL")
        replace_rows(store, "monthly_avg_by_status", months, (means if corrected else known).select("report_month", "weather_status"), known)
        extremes = store.stage(rp.month_extremes(store.read("daily_report", months)))
        all_months = store.spark.createDataFrame([(m,) for m in months], "report_month date")
        replace_rows(store, "monthly_extremes", months, all_months if corrected else extremes.select("report_month"), extremes)
    return True


def replace_rows(store: ObservationStore, table: str, months: set[dt.date], keys: DataFrame, rows: DataFrame) -> None:
    """Exchange the rows of a report table that have one of ``keys``, all within ``months``, for ``rows``."""
    old = [f for f in store.live_files(table) if f.part in months]
    if old:
        kept = store.read(table, months).join(small_side(keys), keys.columns, "left_anti")
        rows = kept.unionByName(rows.select(*kept.columns))
    store.swap(table, old, rows)


def maintain_by_arrival_day(store: ObservationStore, raw: DataFrame, first_batch_id: int = 0) -> int:
    """Apply landed records one arrival day (UTC date of ``received_at``) at a time, oldest first.

    Each step ingests that day's records as one batch and refreshes the daily
    rows, status means and extremes it touched, starting from the state the
    previous step stored. Only the list of arrival days (one date per day)
    reaches the driver. Returns the number of steps; replaying a step with the
    same batch id changes nothing.
    """
    days = [r["d"] for r in raw.select(F.to_date("received_at").alias("d")).distinct().orderBy("d").collect()]
    for step, day in enumerate(days):
        with store.transaction():
            result = ingest_batch(store, raw.filter(F.to_date("received_at") == F.lit(day)), first_batch_id + step)
            refresh_touched(store, result.touched)
    return len(days)
