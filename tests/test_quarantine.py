"""What the feed jobs set aside and store, against plain Python and reference SQL."""

from __future__ import annotations

import json
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal

import duckdb
import pytest

from tests.conftest import as_rows, data_dir
from vejrlake.plans import feeds, maintenance, reports
from vejrlake.session import new_run_dir
from vejrlake.sources.tables import Tables


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def _reason(row):
    """Why a response gives no message, or None."""
    if row.http_status != 200:
        return "http_error"
    try:
        body = json.loads(row.body or "")
    except ValueError:
        return "not_object"
    if not isinstance(body, dict):
        return "not_object"
    lists = [p["values"] for p in (body.get("ranges") or {}).values()]
    if any(not v for v in lists):
        return "empty_values"
    return "non_numeric" if any(isinstance(v[0], (str, bool)) for v in lists) else None


def test_every_response_is_a_message_or_set_aside(spark, small):
    responses = Tables(spark, small).forecast_responses.collect()
    expected = [(r.response_id, r.city, r.fetched_at, r.http_status, r.body, _reason(r)) for r in responses if _reason(r)]
    messages, aside = feeds.convert_responses(spark, small)
    assert as_rows(aside.collect()) == as_rows(expected)
    assert sorted(r[0] for r in messages.select("response_id").collect()) == sorted(r.response_id for r in responses if not _reason(r))


def test_quarantine_holds_rejected_bytes(spark, small):
    raw = {r.message_id: r for r in Tables(spark, small).raw_messages.collect()}
    reasons = {r.message_id: r.reject_reason for r in feeds.validate_observations(spark, small).collect()}
    assert reasons.keys() == raw.keys()
    expected = [(i, raw[i].value, reason, raw[i].received_at) for i, reason in reasons.items() if reason]
    assert expected and as_rows(maintenance.quarantine_contents(spark, small).collect()) == as_rows(expected)


def test_event_log_grows_with_each_run(spark, small):
    log = new_run_dir(spark, "log")
    once = as_rows(feeds.reject_log(spark, small, log).collect())
    assert once and as_rows(feeds.reject_log(spark, small, log).collect()) == sorted(once * 2, key=repr)


def test_name_variants(spark, small):
    def plain(name):
        return unicodedata.normalize("NFC", name.strip().lower()).replace("o̸", "ø")
    reasons = {r.message_id: r.reject_reason for r in feeds.validate_observations(spark, small).collect()}
    texts = {r.message_id: r.value for r in Tables(spark, small).raw_messages.collect() if reasons[r.message_id] is None}
    names = Counter(json.loads(v)["city"] for v in texts.values())
    city = Tables(spark, small).city.collect()
    expected = [(n, c.id, c.name, k) for n, k in names.items() for c in city if plain(n) == plain(c.name) and n != c.name]
    assert expected and as_rows(feeds.town_name_variants(spark, small).collect()) == as_rows(expected)


def test_map_snapshot(spark, small):
    con = duckdb.connect()
    for name in ("city", "weather", "weather_data"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{small}/{name}.parquet')")
    rows = reports.map_snapshot(spark, small).collect()
    assert as_rows(rows) == as_rows(con.sql(reports.MAP_SNAPSHOT_SQL).fetchall())
    assert all(len(r.hourly_temp) == 24 for r in rows)
    assert reports.map_snapshot(spark, small, city_id=3).collect() == [r for r in rows if r.city_id == 3]


def test_forecasts_become_daily_reports(spark, small):
    kept = {"Drizzle", "Rain", "Snow", "Freezing drizzle", "Freezing rain", "Graupel", "Hail"}
    temps = defaultdict(list)
    for m in feeds.forecast_to_messages(spark, small).collect():
        if m.precipitation in kept and abs(m.temperature) < 1000 and m.wind_speed < 1000:
            day, month, year = m.updated_time[:2], m.updated_time[3:5], m.updated_time[6:10]
            temps[m.city, f"{year}-{month}-{day}"].append(m.temperature)
    got = {(r.city_name, str(r.report_date)): (r.readings, r.min_temp, r.max_temp, r.avg_temp)
           for r in maintenance.forecasts_to_daily_report(spark, small).collect()}
    assert got.keys() == temps.keys()
    for key, t in temps.items():
        assert got[key][:3] == (len(t), min(t), max(t)) and abs(got[key][3] - Decimal(sum(t)) / len(t)) <= Decimal("0.005")
