"""Physical plans: pushed filters, pruned columns, broadcast town joins, no Python in report plans."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from vejrlake.plans import reports as R


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_day_filter_is_pushed_to_the_scan(spark, sf001):
    text = plan_text(R.hourly_weather(spark, sf001))
    assert "PushedFilters" in text and "GreaterThanOrEqual(recorded_at" in text


def test_local_day_filter_is_pushed_as_a_range(spark, sf001):
    text = plan_text(R.local_time_avg(spark, sf001))
    assert "GreaterThanOrEqual(recorded_at,2024-10-26T22:00" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(R.daily_stats(spark, sf001))
    for line in text.splitlines():
        if line.strip().startswith("ReadSchema") and "recorded_at" in line:
            assert "wind_speed_ms" not in line and "weather_status" not in line


def test_town_join_is_broadcast_and_report_plans_stay_in_the_jvm(spark, sf001):
    for job in (R.daily_stats, R.hourly_avg, R.status_monthly_avg, R.latest_weather):
        text = plan_text(job(spark, sf001))
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "BroadcastHashJoin" in plan_text(R.daily_stats(spark, sf001))


def test_latest_reading_uses_partial_aggregation(spark, sf001):
    text = plan_text(R.latest_weather(spark, sf001))
    assert "partial_max_by" in text and "Window" not in text


def _extended(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("extended")
    return buf.getvalue()


def _optimized(df) -> str:
    text = _extended(df)
    return text[text.index("== Optimized Logical Plan =="):text.index("== Physical Plan ==")]


def _physical(df) -> str:
    text = _extended(df)
    return text[text.index("== Physical Plan =="):]


def test_message_payload_is_parsed_once(spark, sf001):
    from vejrlake.operators.messages import classify_messages
    from vejrlake.plans import feeds
    from vejrlake.sources.tables import Tables
    classified = classify_messages(Tables(spark, sf001).raw_messages).select("message_id", "reject_reason")
    for df in (classified, feeds.reject_summary(spark, sf001)):
        assert _optimized(df).count("from_json") == 1
        assert _physical(df).count("ArrowEvalPython") == 1


def test_forecast_body_is_parsed_once(spark, sf001):
    from vejrlake.plans import feeds
    df = feeds.to_messages(spark, sf001)
    assert _optimized(df).count("from_json") == 1
    assert _physical(df).count("ArrowEvalPython") == 1


def test_refresh_scans_only_touched_reading_dates(spark):
    import datetime as dt
    from decimal import Decimal

    from pyspark.sql import functions as F

    from vejrlake.plans.store import ObservationStore
    from vejrlake.session import new_run_dir
    store = ObservationStore(spark, new_run_dir(spark, "store")).create()
    rows = [(i, 1, dt.datetime(2024, 1, 1 + i % 20, 12), Decimal("1.00"), Decimal("2.00"), "Rain", False)
            for i in range(200)]
    ddl = ("id bigint, city_id bigint, recorded_at timestamp_ntz, temperature_celsius decimal(5,2), "
           "wind_speed_ms decimal(5,2), weather_status string, time_imputed boolean")
    store.write_readings(spark.createDataFrame(rows, ddl), 0)
    store.write_readings(spark.createDataFrame(rows[:3], ddl), 1)
    batch = store.readings().filter(F.col("batch_id") == 1)
    dates = batch.select("recorded_date").distinct()
    text = plan_text(store.readings().join(dates, "recorded_date", "left_semi"))
    assert "dynamicpruningexpression(recorded_date" in text
