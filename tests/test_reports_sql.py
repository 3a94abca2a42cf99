"""Report jobs against their DuckDB reference SQL, on sf0.01 and on the odd tables."""

from __future__ import annotations

import duckdb
import pytest

from tests.conftest import as_rows
from vejrlake.plans import reports as R

TABLES = ("city", "weather_data", "weather", "daily_report", "monthly_avg_by_status", "monthly_extremes")

CASES = {
    "daily_stats": (R.daily_stats, R.DAILY_STATS_SQL),
    "local_daily_stats": (R.local_daily_stats, R.LOCAL_DAILY_STATS_SQL),
    "status_monthly_avg": (R.status_monthly_avg, R.STATUS_MONTHLY_AVG_SQL),
    "month_extremes": (R.month_extremes, R.MONTH_EXTREMES_SQL),
    "dominant_status": (R.dominant_status, R.DOMINANT_STATUS_SQL),
    "missing_hours": (R.missing_hours, R.MISSING_HOURS_SQL),
    "daily_wind_stats": (R.daily_wind_stats, R.DAILY_WIND_STATS_SQL),
    "exact_avg": (R.exact_avg, R.EXACT_AVG_SQL),
    "hourly_weather": (R.hourly_weather, R.HOURLY_WEATHER_SQL),
    "hourly_avg": (R.hourly_avg, R.HOURLY_AVG_SQL),
    "local_time_avg": (R.local_time_avg, R.LOCAL_TIME_AVG_SQL),
    "load_observations": (R.load_observations, R.LOAD_OBSERVATIONS_SQL),
    "filter_day": (R.filter_day, R.FILTER_DAY_SQL),
    "filter_month": (R.filter_month, R.FILTER_MONTH_SQL),
    "filter_local_day": (R.filter_local_day, R.FILTER_LOCAL_DAY_SQL),
    "time_buckets": (R.reading_time_buckets, R.TIME_BUCKETS_SQL),
    "to_local_time": (R.to_local_time_view, R.TO_LOCAL_TIME_SQL),
    "format_wire_time": (R.wire_times, R.FORMAT_WIRE_TIME_SQL),
    "repeated_readings": (R.repeated_readings, R.REPEATED_READINGS_SQL),
    "suspect_temperatures": (R.suspect_temperatures, R.SUSPECT_TEMPERATURES_SQL),
    "weather_view": (R.weather_view, R.WEATHER_VIEW_SQL),
    "daily_reports": (R.daily_reports, R.DAILY_REPORTS_SQL),
    "daily_reports_for_month": (R.daily_reports_for_month, R.DAILY_REPORTS_FOR_MONTH_SQL),
    "order_report": (R.order_report, R.ORDER_REPORT_SQL),
    "monthly_report": (R.monthly_report, R.MONTHLY_REPORT_SQL),
    "status_board": (R.status_board, R.STATUS_BOARD_SQL),
    "latest_weather": (R.latest_weather, R.LATEST_WEATHER_SQL),
    "list_cities": (R.list_cities, R.LIST_CITIES_SQL),
    "hourly_avg_all_days": (R.hourly_avg_all_days, R.HOURLY_AVG_ALL_DAYS_SQL),
    "fill_hours": (R.fill_hours, R.FILL_HOURS_SQL),
    "temperature_profile": (R.temperature_profile, R.TEMPERATURE_PROFILE_SQL),
    "temperature_profile_mean": (R.temperature_profile_mean, R.TEMPERATURE_PROFILE_MEAN_SQL),
    "format_latest": (R.format_latest, R.FORMAT_LATEST_SQL),
}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    df = job(spark, folder)
    rel = duck(folder).sql(sql)
    assert df.columns == rel.columns
    assert as_rows(df.collect()) == as_rows(rel.fetchall())


def test_ordered_outputs_are_sorted(spark, sf001):
    rows = R.hourly_weather(spark, sf001).collect()
    keys = [(r.city_name, r.recorded_hour) for r in rows]
    assert keys == sorted(keys)
    daily = R.daily_reports(spark, sf001).collect()
    dkeys = [(-r.report_date.toordinal(), r.city_name) for r in daily]
    assert dkeys == sorted(dkeys)
