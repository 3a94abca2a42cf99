"""Approximate queries against exact brute-force answers."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from vejrlake.operators import readings as rd
from vejrlake.plans import feeds
from vejrlake.plans import reports as R
from vejrlake.sources.tables import Tables


def test_quantiles_within_rank_tolerance(spark, sf001):
    t = Tables(spark, sf001)
    readings = rd.town_readings(t.weather, t.weather_data, t.city, with_name=False)
    groups = defaultdict(list)
    for r in (readings.filter(F.col("temperature_celsius").isNotNull())
              .select("city_id", F.trunc(F.to_date("recorded_at"), "month").alias("m"), "temperature_celsius")
              .collect()):
        groups[(r.city_id, r.m)].append(r.temperature_celsius)
    rows = R.approx_temperature_quantiles(spark, sf001).collect()
    assert len(rows) == len(groups)
    for row in rows:
        values = groups[(row.city_id, row.report_month)]
        n = len(values)
        assert row.n == n
        for q, v in ((0.5, row.median_temp), (0.9, row.p90_temp)):
            assert v in values
            at_or_below = sum(1 for x in values if x <= v)
            below = sum(1 for x in values if x < v)
            tol = max(1, 0.01 * n)
            assert abs(at_or_below - q * n) <= tol or below <= q * n <= at_or_below


def test_active_towns_exact_for_small_days(spark, sf001):
    accepted = feeds._accepted(spark, sf001)
    exact = {r.d: r.n for r in accepted.groupBy(F.to_date("received_at").alias("d"))
             .agg(F.count_distinct("city").alias("n")).collect()}
    got = {r.received_date: r.towns for r in feeds.approx_active_towns(spark, sf001).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert got[day] == n if n < 100 else abs(got[day] - n) <= 0.05 * n
