"""Message validation and ingest against a row-by-row Python reference, and hand-worked messages."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import python_ingest
from vejrlake.operators import messages as msg
from vejrlake.operators import readings as rd
from vejrlake.operators import reports as rp
from vejrlake.operators import towns as tw
from vejrlake.operators import views
from vejrlake.plans import feeds, maintenance


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_validation_matches_python(spark, folder):
    expected = {k: v[0] for k, v in python_ingest.classify(folder).items()}
    got = {r.message_id: r.reject_reason for r in feeds.validate_observations(spark, folder).collect()}
    assert got == expected


def test_ingest_matches_python(spark, folder):
    _, rows, _, _ = python_ingest.ingest(folder)
    got = sorted(tuple(r) for r in maintenance.ingest_messages(spark, folder).collect())
    assert got == sorted(rows)


def test_assign_ids_dense_after_max(spark, folder):
    _, _, new, ids = python_ingest.ingest(folder)
    got = {r.name: (r.first_message_id, r.id) for r in feeds.assign_ids(spark, folder).collect()}
    assert got == {name: (first[0], ids[name]) for name, first in new.items()}


def test_relay_and_decode(spark, odd):
    relayed = {r.message_id: r.passed for r in feeds.relay_valid_json(spark, odd).collect()}
    cls = python_ingest.classify(odd)
    for mid, (reason, _) in cls.items():
        assert relayed[mid] == (reason != "bad_json")


# Hand-worked messages; every value is made up for this test.
GOLDEN = [
    (1, "Alpha", "15/01-2024-10:05", 2, 3.0, "Rain"),
    (2, "Alpha", "15/01-2024-10:05", 4, 4.0, "Rain"),
    (3, "Alpha", "15/01-2024-10:40", 7, 5.5, "Snow"),
    (4, "Alpha", "15/01-2024-23:30", -1, 0.0, "Snow"),
    (5, "Beta", "15/01-2024-10:10", -5, 8.0, "Snow"),
    (6, "Beta", "15/01-2024-10:20", None, 9.0, "Hail"),
    (7, "Beta", "16/01-2024-09:00", 7, 2.0, "Rain"),
    (8, "Gamma", "15/01-2024-11:00", 0, 1.0, "Sleet"),
    (9, None, "15/01-2024-11:00", 3, 1.0, "Rain"),
    (10, "Beta", "15/01-2024-12:00", 1000, 1.0, "Rain"),
    (11, "Beta", "2024-01-15 12:00", 1, 1.0, "Drizzle"),
]
FALLBACK = dt.datetime(2024, 2, 1, 12, 0)


@pytest.fixture(scope="module")
def golden(spark):
    raw = spark.createDataFrame(
        [(i, 0, i, FALLBACK, bytearray(json.dumps({"city": c, "latitude": 55.5, "longitude": 12.5, "updated_time": t,
                                                   "temperature": temp, "wind_speed": w, "precipitation": p})
                                       .encode()))
         for i, c, t, temp, w, p in GOLDEN],
        "message_id bigint, src_partition int, src_offset bigint, received_at timestamp_ntz, value binary")
    city = spark.createDataFrame([], "id bigint, name string, country string, latitude decimal(9,6), "
                                     "longitude decimal(9,6)")
    classified = msg.classify_messages(raw)
    accepted = msg.accepted_readings(classified)
    new = tw.new_town_rows(tw.assign_ids(accepted, city))
    towns = city.unionByName(new)
    readings = (tw.attach_city_ids(accepted, towns)
                .select(F.col("message_id").alias("id"), "city_id", "recorded_at", "temperature_celsius",
                        "wind_speed_ms", "weather_status")
                .join(towns.select(F.col("id").alias("city_id"), F.col("name").alias("city_name")), "city_id"))
    return classified, towns, readings


def test_golden_rejects_and_towns(golden):
    classified, towns, _ = golden
    reasons = {r.message_id: r.reject_reason for r in classified.collect()}
    assert reasons[8] == "bad_status" and reasons[9] == "null_city" and reasons[10] == "overflow"
    assert {r.name: r.id for r in towns.collect()} == {"Alpha": 1, "Beta": 2}
    imputed = {r.message_id: r.time_imputed for r in classified.collect()}
    assert imputed[11] and not imputed[1]


def test_golden_daily_and_monthly(golden):
    _, _, readings = golden
    daily = {(r.city_id, r.report_date.isoformat()): (r.min_temp, r.max_temp, r.avg_temp)
             for r in rp.daily_stats(readings).collect()}
    assert daily[(1, "2024-01-15")] == (Decimal("-1.00"), Decimal("7.00"), Decimal("3.00"))
    assert daily[(2, "2024-01-15")] == (Decimal("-5.00"),) * 3
    assert daily[(2, "2024-01-16")] == (Decimal("7.00"),) * 3
    assert daily[(2, "2024-02-01")] == (Decimal("1.00"),) * 3
    monthly = {(r.report_month.isoformat(), r.weather_status): r.avg_temp
               for r in rp.monthly_avg_by_status(readings).collect()}
    assert monthly == {("2024-01-01", "Rain"): Decimal("4.33"), ("2024-01-01", "Snow"): Decimal("0.33"),
                       ("2024-02-01", "Drizzle"): Decimal("1.00")}
    ext = {r.report_month.isoformat(): r for r in rp.month_extremes(rp.daily_stats(readings)).collect()}
    jan = ext["2024-01-01"]
    assert (jan.min_city_id, jan.min_temp, jan.min_recorded_at) == (2, Decimal("-5.00"), dt.datetime(2024, 1, 15))
    assert (jan.max_city_id, jan.max_temp, jan.max_recorded_at) == (1, Decimal("7.00"), dt.datetime(2024, 1, 15))


def test_golden_hourly_profile_and_latest(golden):
    _, _, readings = golden
    hourly = {(r.city_name, r.recorded_hour): (r.avg_temp, r.avg_wind, r.dominant_status)
              for r in rp.summarise_groups(
                  readings.withColumn("recorded_hour", F.date_format("recorded_at", "HH:00:00"))
                  .filter(F.to_date("recorded_at") == F.lit(dt.date(2024, 1, 15))),
                  ["city_name", "recorded_hour"]).collect()}
    assert hourly[("Alpha", "10:00:00")] == (Decimal("4.33"), Decimal("4.17"), "Rain")
    assert hourly[("Alpha", "23:00:00")] == (Decimal("-1.00"), Decimal("0.00"), "Snow")
    assert hourly[("Beta", "10:00:00")] == (Decimal("-5.00"), Decimal("8.50"), "Snow")
    from vejrlake.operators import hourly as hv
    prof = {(r.city_id, r.recorded_hour): r.avg_temp
            for r in hv.temperature_profile(hv.local_time_avg(readings, "2024-01-15")).collect()}
    assert prof[(1, 11)] == Decimal("7.00") and prof[(1, 10)] is None
    links = readings.select(F.col("id").alias("weather_data_id"), "city_id")
    latest = {r.city_id: r.id for r in views.latest_weather(links, readings.drop("city_id", "city_name")).collect()}
    assert latest == {1: 4, 2: 11}


def test_dominant_status_null_rules(spark):
    rows = [(1, dt.datetime(2024, 1, 1, 1), s) for s in (None, None, None, "Snow", "Rain")]
    rows += [(2, dt.datetime(2024, 1, 1, 1), s) for s in (None, "Snow")]
    rows += [(3, dt.datetime(2024, 1, 1, 1), s) for s in ("Hail", "Drizzle")]
    df = spark.createDataFrame(rows, "city_id bigint, recorded_at timestamp_ntz, weather_status string")
    got = {r.city_id: r.dominant_status for r in rp.dominant_status(df).collect()}
    assert got == {1: None, 2: "Snow", 3: "Drizzle"}


def test_observations_distinct_links(spark, odd):
    from vejrlake.sources.tables import Tables
    t = Tables(spark, odd)
    obs = rd.load_observations(t.weather, t.weather_data)
    assert obs.count() == obs.select("id", "city_id").distinct().count()


def test_copies_are_put_together_by_small_tasks_before_parsing(spark):
    # Records made up for the test.
    raw = spark.createDataFrame([(1, None, b"{}"), (1, None, b"{}"), (2, None, b"[")], "message_id long, received_at timestamp_ntz, value binary")
    judged = msg.judged_messages(raw)
    grouped, dealt = judged._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")
    assert "Aggregate" in grouped and "Aggregate" not in dealt
    assert sorted((r.message_id, r.copies, r.reject_reason) for r in judged.collect()) == [(1, 2, "null_city"), (2, 1, "bad_json")]
