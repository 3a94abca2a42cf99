"""Observation store: keyed upserts, replayed batches, refresh, deletes and audits."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import as_rows, data_dir
from vejrlake.plans import ingest as ing
from vejrlake.plans import maintenance as M
from vejrlake.plans import reports as R
from vejrlake.plans.store import ObservationStore, _writers
from vejrlake.session import new_run_dir
from vejrlake.sources.tables import Tables


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def _daily(spark, rows):
    return spark.createDataFrame(rows, "report_date date, city_id bigint, min_temp decimal(5,2), "
                                       "max_temp decimal(5,2), avg_temp decimal(5,2)")


def test_upsert_keeps_untouched_keys_and_is_repeatable(spark):
    store = ObservationStore(spark, new_run_dir(spark, "store")).create()
    day = dt.date(2024, 1, 1)
    one, two = Decimal("1.00"), Decimal("2.00")
    assert store.upsert("daily_report", _daily(spark, [(day, 1, one, one, one), (day, 2, one, one, one)]))
    store.upsert("daily_report", _daily(spark, [(day, 2, two, two, two)]))
    store.upsert("daily_report", _daily(spark, [(day, 2, two, two, two)]))
    got = {r.city_id: r.avg_temp for r in store.report("daily_report").collect()}
    assert got == {1: one, 2: two}
    assert not store.upsert("daily_report", _daily(spark, []))
    assert store.report("daily_report").count() == 2


def test_replayed_batch_adds_nothing(spark, small):
    store = M.new_store(spark, small, history=False)
    raw = Tables(spark, small).raw_messages
    ing.ingest_batch(store, raw, 0)
    first = (as_rows(store.message_readings().collect()), as_rows(store.read("rejects").collect()),
             as_rows(store.towns().collect()))
    ing.ingest_batch(store, raw, 0)
    second = (as_rows(store.message_readings().collect()), as_rows(store.read("rejects").collect()),
              as_rows(store.towns().collect()))
    assert first == second
    ids = [r.id for r in store.message_readings().select("id").collect()]
    assert len(ids) == len(set(ids))


def test_later_batch_skips_ids_stored_before(spark, small):
    store = M.new_store(spark, small, history=False)
    raw = Tables(spark, small).raw_messages
    ing.ingest_batch(store, raw, 0)
    before = store.message_readings().count()
    ing.ingest_batch(store, raw, 1)
    assert store.message_readings().count() == before
    assert store.read("rejects").count() == store.read("rejects").select("message_id").distinct().count()


def _refresh_expected(spark, folder):
    accepted = M.ingest_messages(spark, folder)
    path = new_run_dir(spark, "accepted")
    accepted.write.parquet(path)
    con = duckdb.connect()
    for t in ("weather", "weather_data", "daily_report", "city"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    con.execute(f"CREATE VIEW batch AS SELECT * FROM read_parquet('{path}/*.parquet')")
    exact = ("CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2))")
    return con.sql(f"""
      WITH r AS (SELECT w.city_id, d.recorded_at, d.temperature_celsius AS t
                   FROM weather w JOIN weather_data d ON d.id = w.weather_data_id WHERE w.city_id IN (SELECT id FROM city)
                 UNION ALL SELECT city_id, recorded_at, temperature_celsius FROM batch),
      keys AS (SELECT DISTINCT city_id, CAST(recorded_at AS DATE) AS report_date FROM batch),
      agg AS (SELECT city_id, CAST(recorded_at AS DATE) AS report_date, min(t) AS mn, max(t) AS mx,
                     sum(CAST(t * 100 AS BIGINT)) AS s, count(t) AS n FROM r GROUP BY 1, 2),
      fresh AS (SELECT a.report_date, a.city_id, mn, mx, CASE WHEN n = 0 THEN NULL ELSE {exact} END AS av
                  FROM agg a JOIN keys k USING (city_id, report_date))
      SELECT * FROM fresh UNION ALL
      SELECT DISTINCT d.report_date, d.city_id, d.min_temp, d.max_temp, d.avg_temp FROM daily_report d
       WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.city_id = d.city_id AND k.report_date = d.report_date)
    """).fetchall()


def test_refresh_reports_matches_recompute(spark, small):
    got = M.refresh_reports(spark, small).collect()
    assert as_rows(got) == as_rows(_refresh_expected(spark, small))


def test_upserts_are_full_merges(spark, small):
    merged = {(r.city_id, r.report_date): r.avg_temp for r in M.upsert_daily_report(spark, small).collect()}
    computed = {(r.city_id, r.report_date): r.avg_temp
                for r in R.daily_stats(spark, small).collect()}
    stored = {(r.city_id, r.report_date): r.avg_temp for r in Tables(spark, small).daily_report.collect()}
    assert merged == {**stored, **computed}


def test_rebuild_reports_repeats_extremes_per_status(spark, small):
    rows = M.rebuild_reports(spark, small).collect()
    per_month = {}
    for r in rows:
        per_month.setdefault(r.report_month, set()).add((r.min_city, r.min_temp, r.max_city, r.max_temp))
    assert rows and all(len(v) == 1 for v in per_month.values())


def test_cascade_delete_counts(spark, small):
    got = {r.table_name: (r.rows_before, r.rows_after) for r in M.cascade_delete(spark, small).collect()}
    t = Tables(spark, small)
    links = t.weather
    assert got["city"] == (t.city.count(), t.city.filter(~F.col("id").isin(1, 2)).count())
    assert got["weather"][1] == links.filter(~F.col("city_id").isin(1, 2)).count()
    assert got["monthly_avg_by_status"][0] == got["monthly_avg_by_status"][1]
    gone = (links.groupBy("weather_data_id").agg(F.bool_and(F.col("city_id").isin(1, 2)).alias("g"))
            .filter("g").count())
    assert got["weather_data"] == (t.weather_data.count(), t.weather_data.count() - gone)


def test_check_integrity_counts(spark, odd):
    got = {r.check_name: r.violations for r in M.check_integrity(spark, odd).collect()}
    assert len(got) == 13
    con = duckdb.connect()
    for name in ("city", "weather", "weather_data", "monthly_extremes"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{odd}/{name}.parquet')")
    fk = con.sql("SELECT count(*) FROM weather WHERE city_id NOT IN (SELECT id FROM city)").fetchall()[0][0]
    rfk = con.sql("SELECT count(*) FROM weather WHERE weather_data_id NOT IN (SELECT id FROM weather_data)"
                  ).fetchall()[0][0]
    assert got["weather_city_fk"] == fk and got["weather_reading_fk"] == rfk


def test_stale_daily_reports_statuses(spark, small):
    rows = M.stale_daily_reports(spark, small).collect()
    assert {r.status for r in rows} <= {"missing_in_store", "no_readings", "different"}
    for r in rows:
        if r.status == "missing_in_store":
            assert r.stored_avg is None
        if r.status == "no_readings":
            assert r.computed_avg is None


def test_deleting_again_changes_nothing(spark, small):
    t = Tables(spark, small)
    tables = {n: getattr(t, n) for n in M._CASCADE_TABLES}
    once = M.delete_towns(tables, [1, 2])
    twice = M.delete_towns(once, [1, 2])
    assert {n: df.count() for n, df in once.items()} == {n: df.count() for n, df in twice.items()}


def _raw_messages(spark, rows):
    import json as _json
    return spark.createDataFrame(
        [(mid, 0, mid, received, bytearray(_json.dumps(payload).encode())) for mid, received, payload in rows],
        "message_id bigint, src_partition int, src_offset bigint, received_at timestamp_ntz, value binary")


def test_day_by_day_maintenance_ends_where_one_refresh_ends(spark, small):
    # Made-up messages over three arrival days, including a late reading for an earlier day.
    def payload(city, when, temp):
        return {"city": city, "latitude": 55.5, "longitude": 12.5, "temperature": temp, "wind_speed": 3.0,
                "precipitation": "Rain", "updated_time": when}
    rows = [
        (1, dt.datetime(2024, 3, 1, 10), payload("Made Up Town", "01/03-2024-09:00", 4)),
        (2, dt.datetime(2024, 3, 1, 11), payload("Made Up Town", "01/03-2024-10:00", 6)),
        (3, dt.datetime(2024, 3, 2, 9), payload("Other Town", "02/03-2024-08:00", -2)),
        (4, dt.datetime(2024, 3, 3, 12), payload("Made Up Town", "01/03-2024-23:00", 9)),
        (4, dt.datetime(2024, 3, 3, 12), payload("Made Up Town", "01/03-2024-23:00", 9)),
        (5, dt.datetime(2024, 3, 3, 13), payload(None, "03/03-2024-12:00", 1)),
    ]
    raw = _raw_messages(spark, rows)
    stepwise = M.new_store(spark, small)
    assert ing.maintain_by_arrival_day(stepwise, raw) == 3
    once = M.new_store(spark, small)
    result = ing.ingest_batch(once, raw, 0)
    ing.refresh_touched(once, result.accepted)
    for table in ("daily_report", "monthly_avg_by_status", "monthly_extremes"):
        assert as_rows(stepwise.report(table).collect()) == as_rows(once.report(table).collect())
    town = {r.name: r.id for r in stepwise.towns().collect()}["Made Up Town"]
    day = {r.report_date: r for r in stepwise.report("daily_report").filter(F.col("city_id") == town).collect()}
    assert day[dt.date(2024, 3, 1)].max_temp == Decimal("9.00")
    assert day[dt.date(2024, 3, 1)].avg_temp == Decimal("6.33")


def test_refreshed_monthly_means_equal_a_recompute_from_the_store(spark, small):
    store = M.new_store(spark, small)
    result = ing.ingest_batch(store, Tables(spark, small).raw_messages, 0)
    ing.refresh_touched(store, result.accepted)
    from vejrlake.operators import reports as rp
    months = {r.report_month for r in ing.touched_keys(result.accepted)
              .select(F.trunc("report_date", "month").alias("report_month")).collect()}
    direct = {(r.report_month, r.weather_status): r.avg_temp
              for r in rp.monthly_avg_by_status(store.town_readings()).collect() if r.report_month in months}
    stored = {(r.report_month, r.weather_status): r.avg_temp
              for r in store.report("monthly_avg_by_status").collect() if r.report_month in months}
    assert stored == direct


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_check_integrity_matches_reference_sql(spark, scale):
    import os
    from tests.conftest import DATA_ROOT
    folder = os.path.join(DATA_ROOT, scale)
    con = duckdb.connect()
    for name in ("city", "weather", "weather_data", "daily_report", "monthly_avg_by_status", "monthly_extremes"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    expected = dict(con.sql(M.CHECK_INTEGRITY_SQL).fetchall())
    got = {r.check_name: r.violations for r in M.check_integrity(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stale_daily_reports_match_reference_sql(spark, scale):
    import os
    from tests.conftest import DATA_ROOT
    folder = os.path.join(DATA_ROOT, scale)
    con = duckdb.connect()
    for name in ("city", "weather", "weather_data", "daily_report"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    expected = con.sql(M.STALE_DAILY_REPORTS_SQL).fetchall()
    assert as_rows(M.stale_daily_reports(spark, folder).collect()) == as_rows(expected)


@pytest.mark.parametrize("job, sql", [
    (M.upsert_daily_report, M.UPSERT_DAILY_REPORT_SQL),
    (M.upsert_monthly_avg, M.UPSERT_MONTHLY_AVG_SQL),
    (M.upsert_monthly_extremes, M.UPSERT_MONTHLY_EXTREMES_SQL),
    (M.rebuild_reports, M.REBUILD_REPORTS_SQL),
    (M.current_period_reports, M.CURRENT_PERIOD_REPORTS_SQL),
])
def test_upserts_match_reference_sql(spark, small, job, sql):
    con = duckdb.connect()
    for name in ("city", "weather", "weather_data", "daily_report", "monthly_avg_by_status", "monthly_extremes"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{small}/{name}.parquet')")
    rel = con.sql(sql)
    df = job(spark, small)
    assert df.columns == rel.columns
    assert as_rows(df.collect()) == as_rows(rel.fetchall())


def test_creating_a_store_again_keeps_its_rows(spark, small):
    store = M.new_store(spark, small)
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    before = store.towns().count()
    try:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
        assert before and store.create().towns().count() == before
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)


def test_means_count_readings_stored_without_a_refresh(spark, small):
    # Made-up readings of one town, stored in two batches of which only the second is refreshed.
    def raw(first, temps):
        return _raw_messages(spark, [(first + i, dt.datetime(2031, 3, 2, 10 + i), {
            "city": "Made Up Town", "latitude": 55.5, "longitude": 12.5, "temperature": t, "wind_speed": 3.0,
            "precipitation": "Hail", "updated_time": f"0{first}/03-2031-0{i + 1}:00"}) for i, t in enumerate(temps)])
    store = M.new_store(spark, small)
    ing.ingest_batch(store, raw(1, [10, 10, 10]), 0)
    ing.refresh_touched(store, ing.ingest_batch(store, raw(5, [0]), 1).accepted)
    means = {r.report_month: r.avg_temp for r in store.report("monthly_avg_by_status").where("weather_status = 'Hail'").collect()}
    assert means[dt.date(2031, 3, 1)] == Decimal("7.50")


def test_deleting_towns_deletes_their_extremes(spark, small):
    counts = {r.table_name: (r.rows_before, r.rows_after) for r in M.cascade_delete(spark, small).collect()}
    gone = Tables(spark, small).monthly_extremes.where("min_city_id IN (1, 2) OR max_city_id IN (1, 2)").count()
    assert counts["monthly_extremes"][0] - counts["monthly_extremes"][1] == gone


def test_writing_tasks_grow_in_number_not_in_size(spark):
    assert _writers(spark, 150_000_000) == 150


def test_stored_messages_are_never_sent_whole_to_every_task(spark):
    judged = spark.createDataFrame([(1,), (2,), (None,)], "message_id bigint")
    new = ing.not_stored(judged, spark.createDataFrame([(2,), (3,)], "message_id bigint"))
    assert sorted((r[0] for r in new.collect()), key=str) == [1, None]
    assert "BroadcastHashJoin" not in new._jdf.queryExecution().executedPlan().toString()
