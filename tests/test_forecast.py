"""Forecast responses and the town list against a row-by-row Python reference."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest

from vejrlake.plans import feeds

LABELS = ["Drizzle", "Rain", "Sleet", "Snow", "Freezing drizzle", "Freezing rain", "Graupel", "Hail"]
PARAMS = ["temperature-0m", "wind-speed-10m", "precipitation-type"]


def _refuse(name):
    raise ValueError(name)


def _number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def python_extract(folder):
    out = {}
    for r in pq.read_table(f"{folder}/forecast_responses.parquet").to_pylist():
        if r["http_status"] != 200:
            continue
        try:
            body = json.loads(r["body"], parse_constant=_refuse) if r["body"] is not None else None
        except ValueError:
            body = None
        if not isinstance(body, dict):
            out[r["response_id"]] = (None, None, None, "not_object")
            continue
        ranges = body.get("ranges") if isinstance(body.get("ranges"), dict) else {}
        values, empty, bad = [], False, False
        for p in PARAMS:
            entry = ranges.get(p)
            vals = entry.get("values") if isinstance(entry, dict) else None
            if isinstance(vals, list) and not vals:
                empty = True
            first = vals[0] if isinstance(vals, list) and vals else None
            if first is not None and not _number(first):
                bad = True
            values.append(float(first) if _number(first) else 0.0)
        reason = "empty_values" if empty else "non_numeric" if bad else None
        out[r["response_id"]] = (None, None, None, reason) if reason else (*values, None)
    return out


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_extract_forecast_matches_python(spark, folder):
    got = {r.response_id: (r.temperature_k, r.wind_speed, r.precipitation_code, r.reject_reason)
           for r in feeds.extract_forecast(spark, folder).collect()}
    assert got == python_extract(folder)


def test_messages_match_python(spark, folder):
    rows = {r["response_id"]: r for r in pq.read_table(f"{folder}/forecast_responses.parquet").to_pylist()}
    expected = {}
    for rid, (k, w, c, reason) in python_extract(folder).items():
        if reason:
            continue
        code = int(c)
        expected[rid] = (rows[rid]["city"], rows[rid]["lat"], rows[rid]["lng"], round(k - 273.15), round(w, 1),
                         LABELS[code] if 0 <= code <= 7 else "Unknown",
                         rows[rid]["fetched_at"].strftime("%d/%m-%Y-%H:%M"))
    got = {}
    for r in feeds.forecast_to_messages(spark, folder).collect():
        got[r.response_id] = (r.city, r.latitude, r.longitude, r.temperature, r.wind_speed, r.precipitation,
                              r.updated_time)
        decoded = json.loads(bytes(r.value).decode("utf-8"))
        assert decoded == {"city": r.city, "latitude": r.latitude, "longitude": r.longitude,
                           "temperature": r.temperature, "wind_speed": r.wind_speed,
                           "precipitation": r.precipitation, "updated_time": r.updated_time}
    assert got == expected


def test_read_forecast_responses_flags(spark, odd):
    rows = {r["response_id"]: r for r in pq.read_table(f"{odd}/forecast_responses.parquet").to_pylist()}
    for r in feeds.read_forecast_responses(spark, odd).collect():
        src = rows[r.response_id]
        try:
            valid = src["body"] is not None and (json.loads(src["body"], parse_constant=_refuse) or True)
        except ValueError:
            valid = False
        if src["http_status"] != 200:
            assert (r.ok, r.failure) == (False, "http_error")
        else:
            assert (r.ok, r.failure) == ((True, None) if valid else (False, "not_json"))


_PLAIN = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$")


def test_read_locations_matches_python(spark, odd):
    expected = sorted((r["city"], float(r["lat"]), float(r["lng"]))
                      for r in pq.read_table(f"{odd}/locations.parquet").to_pylist()
                      if r["lat"] is not None and r["lng"] is not None
                      and _PLAIN.match(r["lat"]) and _PLAIN.match(r["lng"]))
    got = sorted(tuple(r) for r in feeds.read_locations(spark, odd).collect())
    assert got == expected


def test_plan_requests_urls(spark, sf001):
    rows = feeds.plan_requests(spark, sf001).collect()
    towns = feeds.read_locations(spark, sf001).count()
    assert len(rows) == towns * 24
    r = rows[0]
    assert r.url.startswith("https://forecast.example/position?coords=POINT(")
    assert "&crs=crs84&parameter-name=temperature-0m,wind-speed-10m,precipitation-type&datetime=2024-10-31T" in r.url
    assert "key" not in r.url.lower() and "token" not in r.url.lower()


def python_hours(folder):
    """Response, town, fetch time, hours ahead, hour and the three values, of each hour that a usable response covers."""
    usable = {i for i, (*_, reason) in python_extract(folder).items() if reason is None}
    for r in pq.read_table(f"{folder}/forecast_responses.parquet").to_pylist():
        if r["response_id"] not in usable:
            continue
        ranges = json.loads(r["body"]).get("ranges")
        entries = [(ranges.get(p) if isinstance(ranges, dict) else None) for p in PARAMS]
        lists = [(e.get("values") if isinstance(e, dict) else None) or [] for e in entries]
        start = r["fetched_at"].replace(minute=0, second=0, microsecond=0)
        for lead in range(max(map(len, lists))):
            values = [v[lead] if lead < len(v) and _number(v[lead]) else None for v in lists]
            yield r["response_id"], r["city"], r["fetched_at"], lead, start + dt.timedelta(hours=lead), *values


def test_hourly_town_forecast_takes_the_last_fetch(spark, folder):
    best = {}
    for response, city, fetched, lead, hour, kelvin, wind, code in python_hours(folder):
        if kelvin is not None:
            best[city, hour] = max(best.get((city, hour), ()), (fetched, response, lead, round(kelvin - 273.15), wind is None, code is None))
    got = {(r.city, r.forecast_hour): (r.response_id, r.lead_hours, r.temperature, r.wind_speed is None, r.precipitation is None)
           for r in feeds.hourly_town_forecast(spark, folder).collect()}
    assert got and got == {k: v[1:] for k, v in best.items()}


def test_forecast_accuracy_compares_with_what_was_reported(spark, folder):
    hours = [h for h in python_hours(folder) if h[5] is not None]
    outcome = {}
    for response, city, fetched, lead, hour, kelvin, *_ in hours:
        if lead == 0:
            outcome[city, hour] = max(outcome.get((city, hour), ()), (fetched, response, kelvin))
    errors = {}
    for _, city, _, lead, hour, kelvin, *_ in hours:
        if lead and (city, hour) in outcome:
            errors.setdefault(lead, []).append(kelvin - outcome[city, hour][2])
    got = {r.lead_hours: r for r in feeds.forecast_accuracy(spark, folder).collect()}
    assert {k: r.comparisons for k, r in got.items()} == {k: len(e) for k, e in errors.items()}
    for lead, e in errors.items():
        assert got[lead].mean_error == pytest.approx(sum(e) / len(e))
        assert got[lead].mean_abs_error == pytest.approx(sum(map(abs, e)) / len(e))
