"""Column functions on small hand-built rows, including odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from vejrlake.functions import aggregate, convert, jsontext, timefmt


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_kelvin_to_celsius_ties_to_even(spark):
    df = one_col(spark, [273.65, 274.65, 275.65, 0.0, None], "k double")
    got = [r[0] for r in df.select(convert.kelvin_to_celsius("k")).collect()]
    assert got == [0, 2, 2, -273, None]


def test_round_wind_follows_binary_value(spark):
    df = one_col(spark, [0.15, 0.25, 0.35, 4.45, 3.04, 0.05, -0.15, None], "w double")
    got = [r[0] for r in df.select(convert.round_wind("w")).collect()]
    assert got == [0.1, 0.2, 0.3, 4.5, 3.0, 0.1, -0.1, None]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.floats(min_value=0, max_value=2000, allow_nan=False), min_size=200, max_size=200))
def test_round_wind_matches_python_round(spark, values):
    grid = [i / 1000 for i in range(0, 20000, 7)] + [i / 100 + 0.005 for i in range(0, 3000)] + values
    df = one_col(spark, grid, "w double")
    got = [r[0] for r in df.select(convert.round_wind("w")).collect()]
    assert got == [round(v, 1) for v in grid]


def test_precipitation_label(spark):
    df = one_col(spark, [2.9, -0.9, 8.0, -1.0, 0.0, 7.0, None], "c double")
    got = [r[0] for r in df.select(convert.precipitation_label("c")).collect()]
    assert got == ["Sleet", "Drizzle", "Unknown", "Unknown", "Drizzle", "Hail", "Unknown"]


def test_to_stored_decimal_and_overflow(spark):
    df = one_col(spark, [2.675, -2.675, 999.994, 999.995, 1e300, None], "x double")
    rows = df.select(convert.to_stored_decimal("x"), convert.does_not_fit("x")).collect()
    assert [r[0] for r in rows] == [Decimal("2.68"), Decimal("-2.68"), Decimal("999.99"), None, None, None]
    assert [r[1] for r in rows] == [False, False, False, True, True, False]


def test_decimal_text(spark):
    df = one_col(spark, [Decimal("-3.00"), Decimal("7.50"), Decimal("0.00"), Decimal("10.00"), None], "x decimal(5,2)")
    assert [r[0] for r in df.select(convert.decimal_text("x")).collect()] == ["-3", "7.5", "0", "10", None]


def test_parse_wire_time(spark):
    texts = ["5/1-2024-7:3", "15/01-2024-10:05", "31/02-2024-10:00", "05/01-2024-24:00",
             "05/01-2024-07:03:09", "", None, "2024-01-15 12:00", "005/01-2024-07:03", " 5/1-2024-7:3"]
    got = [r[0] for r in one_col(spark, texts, "s string").select(timefmt.parse_wire_time("s")).collect()]
    assert got[:2] == [dt.datetime(2024, 1, 5, 7, 3), dt.datetime(2024, 1, 15, 10, 5)]
    assert got[2:] == [None] * 8


def test_local_time_daylight_saving(spark):
    times = [dt.datetime(2024, 3, 31, 0, 30), dt.datetime(2024, 3, 31, 1, 30),
             dt.datetime(2024, 10, 27, 0, 30), dt.datetime(2024, 10, 27, 1, 30)]
    df = one_col(spark, times, "t timestamp_ntz")
    got = [r[0] for r in df.select(timefmt.to_local_time("t")).collect()]
    assert got == [dt.datetime(2024, 3, 31, 1, 30), dt.datetime(2024, 3, 31, 3, 30),
                   dt.datetime(2024, 10, 27, 2, 30), dt.datetime(2024, 10, 27, 2, 30)]


def test_local_day_bounds(spark):
    start, end = timefmt.local_day_bounds("2024-10-27")
    row = spark.range(1).select(start, end).first()
    assert row[0] == dt.datetime(2024, 10, 26, 22) and row[1] == dt.datetime(2024, 10, 27, 23)


def test_exact_avg_rounds_once(spark):
    rows = [(Decimal("0.01"),)] * 10_000 + [(Decimal("0.00"),)] * 10_001 + [(None,)] * 5
    df = spark.createDataFrame(rows, "t decimal(5,2)")
    assert df.agg(aggregate.exact_avg("t")).first()[0] == Decimal("0.00")
    neg = spark.createDataFrame([(Decimal("-0.01"),), (Decimal("0.00"),)], "t decimal(5,2)")
    assert neg.agg(aggregate.exact_avg("t")).first()[0] == Decimal("-0.01")
    empty = spark.createDataFrame([(None,)], "t decimal(5,2)")
    assert empty.agg(aggregate.exact_avg("t")).first()[0] is None


def test_json_document_check():
    assert jsontext.is_json_document(b'{"a": 1}')
    assert jsontext.is_json_document(b"7") and jsontext.is_json_document(b"null")
    assert jsontext.is_json_document(b'[{"city": "x"}]')
    assert jsontext.is_json_document(b'{"a": 1, "a": 2}')
    for bad in (b'{"a": 1} x', b"{\xff}", b"", b'{"a": NaN}', b"Infinity", b'{"a": 1', None):
        assert not jsontext.is_json_document(bad)


def test_json_ok_column(spark):
    df = spark.createDataFrame([(bytearray(b"{}"),), (bytearray(b"{"),), (None,)], "v binary")
    assert [r[0] for r in df.select(jsontext.json_ok("v")).collect()] == [True, False, False]


def test_json_nested_beyond_the_parser():
    from vejrlake.functions.jsontext import _is_deep_json, is_json_document
    deep = "[" * 20_000 + "]" * 20_000
    assert is_json_document(deep) and not is_json_document(deep + "]") and not is_json_document(deep[:-1])
    good = ['{"a":[1,{}],"a":"x\\n"}', " 7 ", '"x"', "[]", "[null,true]", "-1.5e3"]
    bad = ["", "[1,]", "{,}", '{"a"}', "[}", "1 2", "{\"a\":1,}", "[1 2]", "01", "NaN", '"\t"', "]"]
    assert all(map(_is_deep_json, good)) and not any(map(_is_deep_json, bad))
