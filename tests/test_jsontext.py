"""Whole-text JSON validity equals Python's strict parser, whichever of the two checks decides."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from vejrlake.functions.jsontext import _PATTERN_DEPTH, _json_pattern, is_json_document, json_ok

# Made-up texts at the edges of the grammar.
TEXTS = ["", " ", "7", "-0", "01", "1.", ".5", "1e5", "1E+05", "-", "null", "nul", "NaN", "Infinity", '"a', '"a"', '"\\x"', '"\\u12G4"', '"\\ud800"',
         '"tab\there"', "[]", "[ ]", "[,]", "[1,]", "[1 2]", "[1,2]", "{}", "{,}", '{"a":1,}', '{"a":1 "b":2}', '{"a":1,"a":2}', "{'a':1}",
         '{"a":{"b":[{"c":[1,[2]]}]}}', '{"a":1} x', ' {"a" : [ 1 , "}" ] } \n', "[" * 30 + "]" * 30, "[" * 2000 + "]" * 2000, "[" * 30 + "]" * 29,
         "﻿1", '{"å":"ø "}', '"' + "x\\n" * 50_000 + '"', "[" + "1," * 50_000 + "1]", "tru", "true false"]


def _damaged(rng: random.Random) -> str:
    text = json.dumps({"ranges": {"t": {"type": "NdArray", "values": [rng.random(), None, -3e9]}}, "city": "Æbeltoft \"x\"", "n": [[], {}, True]})
    at = rng.randrange(len(text))
    return text[:at] + rng.choice(["", ",", "}", '"', "\\", "0", " "]) + text[at + rng.randrange(2):]


def test_validity_equals_the_strict_parser(spark):
    rng = random.Random(3)
    values = [t.encode() for t in TEXTS + [_damaged(rng) for _ in range(600)]] + [b"\xff", b'"\xed\xa0\x80"', b'{"a":"\xc3"}', None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value binary")
    got = dict(rows.select("i", json_ok("value")).collect())
    assert [v for i, v in enumerate(values) if got[i] != is_json_document(v)] == []


def test_ordinary_texts_need_no_python(spark, sf001):
    pattern = _json_pattern(_PATTERN_DEPTH)
    messages = spark.read.parquet(f"{sf001}/raw_messages.parquet").select(F.col("value").cast("string").alias("text"))
    bodies = spark.read.parquet(f"{sf001}/forecast_responses.parquet").select(F.col("body").alias("text"))
    for texts in (messages, bodies):
        left = texts.where(~F.col("text").rlike(pattern)).collect()
        assert not any(is_json_document(r.text) for r in left)
