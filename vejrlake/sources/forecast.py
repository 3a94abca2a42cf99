"""Landed forecast responses: one row per request, with status and body."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vejrlake.functions.jsontext import json_ok
from vejrlake.schemas import FORECAST_RESPONSES
from vejrlake.sources.tables import conform


def read_forecast_responses(spark: SparkSession, path: str) -> DataFrame:
    """Scan landed responses with the declared envelope schema."""
    return conform(spark.read.schema(FORECAST_RESPONSES).parquet(path), FORECAST_RESPONSES)


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``ok`` and ``failure``: usable-looking responses versus failed requests.

    ``ok`` needs HTTP 200 and a body that is valid JSON of any kind. A failure
    is ``http_error`` for any other status, else ``not_json``. Retries stay
    separate rows.
    """
    parsed = json_ok("body")
    failure = (F.when(F.col("http_status") != 200, F.lit("http_error"))
               .when(~parsed, F.lit("not_json")))
    return (responses
            .withColumn("failure", failure)
            .withColumn("ok", F.col("failure").isNull()))


def split_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ok, failed) halves of :func:`classify_responses`."""
    classified = classify_responses(responses)
    return classified.filter("ok"), classified.filter("NOT ok")
