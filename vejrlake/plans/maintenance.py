"""Store maintenance jobs: ingest, report refresh and rebuild, upserts, deletes and audits.

Jobs that change stored tables run against a fresh observation store under the
session's work root, loaded from the data folder, and return the changed table
read back from the store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vejrlake import schemas as S
from vejrlake.operators import readings as rd
from vejrlake.operators import reports as rp
from vejrlake.operators import views
from vejrlake.operators.joins import small_side
from vejrlake.plans.feeds import convert_responses
from vejrlake.plans.ingest import ingest_batch, refresh_touched
from vejrlake.plans.reports import DAILY_STATS_SQL, MONTH_EXTREMES_SQL, STATUS_MONTHLY_AVG_SQL
from vejrlake.plans.store import ObservationStore
from vejrlake.session import ensure_checkpoint_dir, new_run_dir
from vejrlake.sources.sinks import write_json_lines
from vejrlake.sources.tables import Tables, conform

INGEST_BATCH = 0


def new_store(spark: SparkSession, data_dir: str, history: bool = True, reports: bool = True) -> ObservationStore:
    """A fresh store under the work root with the folder's towns, and optionally readings and reports."""
    store = ObservationStore(spark, new_run_dir(spark, "store")).create()
    store.load_history(Tables(spark, data_dir), with_readings=history, with_reports=reports)
    return store


def _ingested(store: ObservationStore) -> DataFrame:
    return (store.message_readings()
            .select("id", "city_id", "recorded_at", "temperature_celsius", "wind_speed_ms",
                    "weather_status", "time_imputed", "recorded_date"))


def ingest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landed messages, register unseen towns and store accepted readings and rejects."""
    store = new_store(spark, data_dir, history=False, reports=False)
    ingest_batch(store, Tables(spark, data_dir).raw_messages, INGEST_BATCH)
    return _ingested(store)


def quarantine_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rejected messages as an ingest stored them: bytes, reason and arrival time."""
    store = new_store(spark, data_dir, history=False, reports=False)
    ingest_batch(store, Tables(spark, data_dir).raw_messages, INGEST_BATCH)
    return store.read("rejects").select("message_id", "value", "reject_reason", "received_at")


def register_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The town table after an ingest, which writes towns first seen in accepted messages before their readings."""
    store = new_store(spark, data_dir, history=False, reports=False)
    ingest_batch(store, Tables(spark, data_dir).raw_messages, INGEST_BATCH)
    return store.towns()


def forecasts_to_daily_report(spark: SparkSession, data_dir: str, missing: str = "zero") -> DataFrame:
    """Landed responses the whole way: messages, stored readings, and the report of every town and date.

    ``missing`` tells whether an absent forecast value counts as 0 (``zero``)
    or stays null (``null``). Starts with the registered towns and no readings.
    """
    messages, _ = convert_responses(spark, data_dir, missing)
    store = new_store(spark, data_dir, history=False, reports=False)
    fetched = Tables(spark, data_dir).forecast_responses.select("response_id", F.col("fetched_at").alias("received_at"))
    result = ingest_batch(store, messages.join(fetched, "response_id").select(
        F.col("response_id").alias("message_id"), "received_at", "value"), INGEST_BATCH)
    refresh_touched(store, result.touched)
    counts = store.read("report_parts").groupBy("city_id", "report_date").agg(F.sum("readings").alias("readings"))
    towns = small_side(store.towns().select(F.col("id").alias("city_id"), F.col("name").alias("city_name")))
    return store.report("daily_report").join(counts, ["city_id", "report_date"]).join(towns, "city_id").select(
        "city_id", "city_name", "report_date", "readings", "min_temp", "max_temp", "avg_temp")


def append_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after appending the accepted messages to the stored history."""
    store = new_store(spark, data_dir, reports=False)
    ingest_batch(store, Tables(spark, data_dir).raw_messages, INGEST_BATCH)
    cols = ["source", "id", "city_id", "recorded_at", "temperature_celsius", "wind_speed_ms", "weather_status"]
    rows = store.readings()
    stored = rows.filter(F.col("source") == "store").select(*cols).dropDuplicates(["id", "city_id"])
    return stored.unionByName(rows.filter(F.col("source") == "message").select(*cols))


def refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed messages as one batch, then refresh every touched report key."""
    store = new_store(spark, data_dir)
    result = ingest_batch(store, Tables(spark, data_dir).raw_messages, INGEST_BATCH)
    refresh_touched(store, result.touched)
    return store.report("daily_report").select("report_date", "city_id", "min_temp", "max_temp", "avg_temp")


def _registered_readings(t: Tables) -> DataFrame:
    return rd.town_readings(t.weather, t.weather_data, t.city, with_name=False)


def rebuild_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute all three report tables from the whole history, overwrite them, and show every month."""
    t = Tables(spark, data_dir)
    store = ObservationStore(spark, new_run_dir(spark, "store")).create()
    readings = _registered_readings(t)
    daily = rp.daily_stats(readings)
    store.replace("daily_report", daily)
    store.replace("monthly_avg_by_status", rp.monthly_avg_by_status(readings))
    store.replace("monthly_extremes", rp.month_extremes(store.report("daily_report")))
    return views.monthly_report(store.report("monthly_avg_by_status"), store.report("monthly_extremes"), t.city)


def current_period_reports(spark: SparkSession, data_dir: str, today: dt.date = dt.date(2024, 10, 31)) -> DataFrame:
    """The periodic job: refresh today's daily rows and this month's status means and extremes.

    ``today`` is compared with UTC dates of the readings. No readings today
    means no daily write; the month's rows are still refreshed from its readings.
    """
    t = Tables(spark, data_dir)
    store = new_store(spark, data_dir, history=False)
    readings = _registered_readings(t)
    store.upsert("daily_report", rp.daily_stats(readings, today))
    month_start = dt.date(today.year, today.month, 1)
    store.upsert("monthly_avg_by_status", rp.monthly_avg_by_status(readings, today.year, today.month))
    month_daily = store.report("daily_report").filter(F.trunc("report_date", "month") == F.lit(month_start))
    store.upsert("monthly_extremes", rp.month_extremes(month_daily))
    return store.report("monthly_avg_by_status")


def upsert_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily report after upserting rows recomputed from the whole history."""
    store = new_store(spark, data_dir, history=False)
    store.upsert("daily_report", rp.daily_stats(_registered_readings(Tables(spark, data_dir))))
    return store.report("daily_report").select("report_date", "city_id", "min_temp", "max_temp", "avg_temp")


def upsert_monthly_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly status means after upserting means recomputed from the whole history."""
    store = new_store(spark, data_dir, history=False)
    store.upsert("monthly_avg_by_status", rp.monthly_avg_by_status(_registered_readings(Tables(spark, data_dir))))
    return store.report("monthly_avg_by_status")


def upsert_monthly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly extremes after upserting extremes recomputed from the whole history."""
    store = new_store(spark, data_dir, history=False)
    daily = rp.daily_stats(_registered_readings(Tables(spark, data_dir)))
    store.upsert("monthly_extremes", rp.month_extremes(daily))
    return store.report("monthly_extremes")


UPSERT_DAILY_REPORT_SQL = f"""WITH c AS ({DAILY_STATS_SQL}), s AS (SELECT DISTINCT * FROM daily_report)
SELECT report_date, city_id, min_temp, max_temp, avg_temp FROM c
UNION ALL SELECT report_date, city_id, min_temp, max_temp, avg_temp FROM s
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.city_id = s.city_id AND c.report_date = s.report_date)"""

UPSERT_MONTHLY_AVG_SQL = f"""WITH c AS ({STATUS_MONTHLY_AVG_SQL}), s AS (SELECT DISTINCT * FROM monthly_avg_by_status)
SELECT report_month, weather_status, avg_temp FROM c
UNION ALL SELECT report_month, weather_status, avg_temp FROM s
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.report_month = s.report_month AND c.weather_status = s.weather_status)"""

UPSERT_MONTHLY_EXTREMES_SQL = f"""WITH c AS ({MONTH_EXTREMES_SQL})
SELECT * FROM c UNION ALL
SELECT * FROM monthly_extremes s WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.report_month = s.report_month)"""


REBUILD_REPORTS_SQL = f"""WITH a AS ({STATUS_MONTHLY_AVG_SQL}), e AS ({MONTH_EXTREMES_SQL})
SELECT a.report_month, a.weather_status, a.avg_temp, c1.name AS min_city, e.min_temp, e.min_recorded_at,
  c2.name AS max_city, e.max_temp, e.max_recorded_at
FROM a LEFT JOIN e ON e.report_month = a.report_month
LEFT JOIN city c1 ON c1.id = e.min_city_id LEFT JOIN city c2 ON c2.id = e.max_city_id"""

CURRENT_PERIOD_REPORTS_SQL = f"""WITH c AS (SELECT * FROM ({STATUS_MONTHLY_AVG_SQL}) x
  WHERE report_month = DATE '2024-10-01'), s AS (SELECT DISTINCT * FROM monthly_avg_by_status)
SELECT report_month, weather_status, avg_temp FROM c
UNION ALL SELECT report_month, weather_status, avg_temp FROM s
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.report_month = s.report_month AND c.weather_status = s.weather_status)"""


# ---------------------------------------------------------------- audits

def stale_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily rows that disagree with a recomputation, or are missing on either side."""
    t = Tables(spark, data_dir)
    stored = (t.daily_report.dropDuplicates(["city_id", "report_date"])
              .withColumn("s_present", F.lit(True)).alias("s"))
    computed = (rp.daily_stats(_registered_readings(t))
                .withColumn("c_present", F.lit(True)).alias("c"))
    j = stored.join(computed, ["city_id", "report_date"], "full_outer")
    same = (F.col("s.min_temp").eqNullSafe(F.col("c.min_temp"))
            & F.col("s.max_temp").eqNullSafe(F.col("c.max_temp"))
            & F.col("s.avg_temp").eqNullSafe(F.col("c.avg_temp")))
    status = (F.when(F.col("s_present").isNull(), F.lit("missing_in_store"))
              .when(F.col("c_present").isNull(), F.lit("no_readings"))
              .when(~same, F.lit("different")))
    return (j.select("city_id", "report_date", status.alias("status"),
                     F.col("s.avg_temp").alias("stored_avg"), F.col("c.avg_temp").alias("computed_avg"))
            .filter(F.col("status").isNotNull()))


STALE_DAILY_REPORTS_SQL = f"""WITH s AS (SELECT DISTINCT city_id, report_date, min_temp, max_temp, avg_temp
  FROM daily_report), c AS ({DAILY_STATS_SQL})
SELECT coalesce(s.city_id, c.city_id) AS city_id, coalesce(s.report_date, c.report_date) AS report_date,
  CASE WHEN s.city_id IS NULL THEN 'missing_in_store' WHEN c.city_id IS NULL THEN 'no_readings'
       ELSE 'different' END AS status,
  s.avg_temp AS stored_avg, c.avg_temp AS computed_avg
FROM s FULL OUTER JOIN c ON s.city_id = c.city_id AND s.report_date = c.report_date
WHERE s.city_id IS NULL OR c.city_id IS NULL OR s.min_temp IS DISTINCT FROM c.min_temp
   OR s.max_temp IS DISTINCT FROM c.max_temp OR s.avg_temp IS DISTINCT FROM c.avg_temp"""


def _key_audit(df: DataFrame, keys: list[str], extra: dict | None = None) -> DataFrame:
    """One pass over a table: rows whose non-null key repeats, plus extra per-row rule counts.

    Rows are first grouped by key (partial counts combine map-side), so each
    table is scanned and shuffled once however many of its rules are checked.
    """
    extra = extra or {}
    grouped = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(F.when(cond, 1).otherwise(0)).alias(name) for name, cond in extra.items()])
    key_ok = F.lit(True)
    for k in keys:
        key_ok = key_ok & F.col(k).isNotNull()
    return grouped.agg(
        F.sum(F.when(key_ok & (F.col("_rows") > 1), F.col("_rows")).otherwise(0)).alias("dup"),
        *[F.sum(name).alias(name) for name in extra])


def check_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per key, not-null and reference rule of the stored tables (zero rows included)."""
    t = Tables(spark, data_dir)
    city, weather, wd = t.city, t.weather, t.weather_data
    daily, avgs, ext = t.daily_report, t.monthly_avg_by_status, t.monthly_extremes
    city_ids = small_side(city.select(F.col("id").alias("_id")).filter(F.col("_id").isNotNull()).distinct())

    def known(col: str, flag: str) -> DataFrame:
        return city_ids.select(F.col("_id").alias(col), F.lit(True).alias(flag))

    city_id = _key_audit(city, ["id"], {"city_name_not_null": F.col("name").isNull()})
    city_name = _key_audit(city, ["name"])
    wd_audit = _key_audit(wd, ["id"], {"weather_data_time_not_null": F.col("recorded_at").isNull()})
    reading_ids = wd.select(F.col("id").alias("weather_data_id")).filter(F.col("weather_data_id").isNotNull())
    links = (weather.join(known("city_id", "_city_ok"), "city_id", "left")
             .join(reading_ids.distinct().withColumn("_reading_ok", F.lit(True)), "weather_data_id", "left")
             .agg(F.sum(F.when(F.col("_city_ok").isNull(), 1).otherwise(0)).alias("weather_city_fk"),
                  F.sum(F.when(F.col("_reading_ok").isNull(), 1).otherwise(0)).alias("weather_reading_fk")))
    daily_audit = _key_audit(daily.join(known("city_id", "_ok"), "city_id", "left"), ["city_id", "report_date"],
                             {"daily_report_city_fk": F.col("_ok").isNull()})
    avg_audit = _key_audit(avgs, ["report_month", "weather_status"], {
        "monthly_avg_not_null": F.col("report_month").isNull() | F.col("weather_status").isNull()
        | F.col("avg_temp").isNull()})
    ext_audit = _key_audit(
        ext.join(known("min_city_id", "_min_ok"), "min_city_id", "left")
        .join(known("max_city_id", "_max_ok"), "max_city_id", "left"),
        ["report_month"], {"monthly_extremes_city_fk": F.col("_min_ok").isNull() | F.col("_max_ok").isNull()})

    def rows(df: DataFrame, names: dict[str, str]) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(check).alias("check_name"), F.coalesce(F.col(col), F.lit(0)).cast("bigint")
                     .alias("violations")) for check, col in names.items()])).alias("c")).select("c.*")

    parts = [
        rows(city_id, {"city_id_unique": "dup", "city_name_not_null": "city_name_not_null"}),
        rows(city_name, {"city_name_unique": "dup"}),
        rows(wd_audit, {"weather_data_id_unique": "dup", "weather_data_time_not_null": "weather_data_time_not_null"}),
        rows(links, {"weather_city_fk": "weather_city_fk", "weather_reading_fk": "weather_reading_fk"}),
        rows(daily_audit, {"daily_report_key_unique": "dup", "daily_report_city_fk": "daily_report_city_fk"}),
        rows(avg_audit, {"monthly_avg_key_unique": "dup", "monthly_avg_not_null": "monthly_avg_not_null"}),
        rows(ext_audit, {"monthly_extremes_month_unique": "dup",
                         "monthly_extremes_city_fk": "monthly_extremes_city_fk"}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _dup_sql(table: str, keys: str) -> str:
    nonnull = " AND ".join(f"{k.strip()} IS NOT NULL" for k in keys.split(","))
    return (f"SELECT CAST(coalesce(sum(c), 0) AS BIGINT) FROM (SELECT count(*) AS c FROM {table} "
            f"WHERE {nonnull} GROUP BY {keys} HAVING count(*) > 1)")


CHECK_INTEGRITY_SQL = f"""
SELECT 'city_id_unique' AS check_name, ({_dup_sql('city', 'id')}) AS violations
UNION ALL SELECT 'city_name_unique', ({_dup_sql('city', 'name')})
UNION ALL SELECT 'city_name_not_null', (SELECT count(*) FROM city WHERE name IS NULL)
UNION ALL SELECT 'weather_data_id_unique', ({_dup_sql('weather_data', 'id')})
UNION ALL SELECT 'weather_data_time_not_null', (SELECT count(*) FROM weather_data WHERE recorded_at IS NULL)
UNION ALL SELECT 'weather_city_fk',
  (SELECT count(*) FROM weather w WHERE NOT EXISTS (SELECT 1 FROM city c WHERE c.id = w.city_id))
UNION ALL SELECT 'weather_reading_fk',
  (SELECT count(*) FROM weather w WHERE NOT EXISTS (SELECT 1 FROM weather_data d WHERE d.id = w.weather_data_id))
UNION ALL SELECT 'daily_report_key_unique', ({_dup_sql('daily_report', 'city_id, report_date')})
UNION ALL SELECT 'daily_report_city_fk',
  (SELECT count(*) FROM daily_report r WHERE NOT EXISTS (SELECT 1 FROM city c WHERE c.id = r.city_id))
UNION ALL SELECT 'monthly_avg_key_unique', ({_dup_sql('monthly_avg_by_status', 'report_month, weather_status')})
UNION ALL SELECT 'monthly_avg_not_null', (SELECT count(*) FROM monthly_avg_by_status
  WHERE report_month IS NULL OR weather_status IS NULL OR avg_temp IS NULL)
UNION ALL SELECT 'monthly_extremes_month_unique', ({_dup_sql('monthly_extremes', 'report_month')})
UNION ALL SELECT 'monthly_extremes_city_fk', (SELECT count(*) FROM monthly_extremes e
  WHERE NOT EXISTS (SELECT 1 FROM city c WHERE c.id = e.min_city_id)
     OR NOT EXISTS (SELECT 1 FROM city c WHERE c.id = e.max_city_id))
"""


# ---------------------------------------------------------------- deletes

_CASCADE_TABLES = ("city", "weather", "weather_data", "daily_report", "monthly_avg_by_status", "monthly_extremes")


def delete_towns(tables: dict[str, DataFrame], city_ids: list[int]) -> dict[str, DataFrame]:
    """The six tables without the given towns and everything that depends on them.

    Links of the towns go; a reading goes when every one of its links pointed
    to a deleted town (readings that already had no link stay); daily rows of
    the towns and extremes naming them go; status means stay.
    """
    ids = [int(i) for i in city_ids]
    gone = F.col("city_id").isin(ids)
    links = tables["weather"]
    orphaned = (links.groupBy("weather_data_id").agg(F.bool_and(gone).alias("all_gone"))
                .filter("all_gone").select(F.col("weather_data_id").alias("id")))
    return {
        "city": tables["city"].filter(~F.col("id").isin(ids)),
        "weather": links.filter(~gone),
        "weather_data": tables["weather_data"].join(orphaned, "id", "left_anti"),
        "daily_report": tables["daily_report"].filter(~gone),
        "monthly_avg_by_status": tables["monthly_avg_by_status"],
        "monthly_extremes": tables["monthly_extremes"].filter(
            ~(F.col("min_city_id").isin(ids) | F.col("max_city_id").isin(ids))),
    }


_PARTITION_OF = {"daily_report": "report_date", "monthly_avg_by_status": "report_month",
                 "monthly_extremes": "report_month"}


def cascade_delete(spark: SparkSession, data_dir: str, city_ids: tuple[int, ...] = (1, 2)) -> DataFrame:
    """Delete towns with their dependents from the six tables; row counts before and after.

    Tables that lose rows are written anew without them, to a new folder, so no
    partition of a deleted town is left behind; the others stay where they are.
    Running it again with the same ids changes nothing. In a live store,
    :func:`vejrlake.plans.corrections.delete_towns` rewrites single files.
    """
    t = Tables(spark, data_dir)
    root = new_run_dir(spark, "tables")
    current = {name: getattr(t, name) for name in _CASCADE_TABLES}
    counts = []
    for name, kept in delete_towns(current, list(city_ids)).items():
        before, after = current[name].count(), kept.count()
        if after < before:
            (kept.write.partitionBy(_PARTITION_OF[name]) if name in _PARTITION_OF else kept.write).parquet(f"{root}/{name}")
        counts.append((name, before, after))
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_after bigint")


# ---------------------------------------------------------------- exports

def export_reports_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly report of every stored month as JSON lines with ISO dates and explicit nulls."""
    t = Tables(spark, data_dir)
    rows = views.monthly_report(t.monthly_avg_by_status.dropDuplicates(["report_month", "weather_status"]),
                                t.monthly_extremes, t.city)
    iso = "yyyy-MM-dd'T'HH:mm:ss"
    doc = F.to_json(F.struct(
        F.date_format("report_month", "yyyy-MM-dd").alias("report_month"), "weather_status", "avg_temp",
        "min_city", "min_temp", F.date_format("min_recorded_at", iso).alias("min_recorded_at"),
        "max_city", "max_temp", F.date_format("max_recorded_at", iso).alias("max_recorded_at")),
        {"ignoreNullFields": "false"})
    out = new_run_dir(spark, "report-export")
    write_json_lines(rows.select(doc.alias("json")), "json", out)
    line = F.from_json("value", "report_month date, weather_status string")
    return spark.read.text(out).select(line["report_month"].alias("report_month"), line["weather_status"].alias("weather_status"), F.col("value").alias("json"))
