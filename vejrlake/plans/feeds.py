"""Jobs over the landed feeds: forecast responses, the message topic and the town list.

Each job takes a session and the folder holding the tables. Jobs whose purpose
includes writing (messages for publishing, the event log, JSON exports) write
into a fresh folder under the session's work root and return the rows they
wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vejrlake.functions.convert import format_log_time, kelvin_to_celsius, precipitation_label, round_wind
from vejrlake.operators import forecast as fc
from vejrlake.operators import messages as msg
from vejrlake.operators import towns as tw
from vejrlake.session import new_run_dir
from vejrlake.sources import forecast as fsrc
from vejrlake.sources.locations import parse_locations
from vejrlake.sources.sinks import write_event_log, write_text_messages
from vejrlake.sources.tables import Tables


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# ---------------------------------------------------------------- town list

def read_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Town names with numeric coordinates from the text town list."""
    return parse_locations(_t(spark, data_dir).locations)


def attach_city_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Town-list rows with the id of the exactly equal registered name."""
    t = _t(spark, data_dir)
    return tw.attach_city_ids(parse_locations(t.locations), t.city).select("city", "lat", "lng", "city_id")


def plan_requests(spark: SparkSession, data_dir: str,
                  first_hour: dt.datetime = dt.datetime(2024, 10, 31, 0),
                  last_hour: dt.datetime = dt.datetime(2024, 10, 31, 23),
                  base_url: str = fc.DEFAULT_BASE_URL) -> DataFrame:
    """One forecast request per town-list row and hour."""
    return fc.plan_requests(parse_locations(_t(spark, data_dir).locations), first_hour, last_hour, base_url)


# ---------------------------------------------------------------- forecast responses

def read_forecast_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed response flagged usable-looking or failed, with the failure reason."""
    return fsrc.classify_responses(_t(spark, data_dir).forecast_responses).select("response_id", "ok", "failure")


def extract_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """First values of the three parameters of each HTTP 200 response, or the reject reason."""
    return fc.extract_forecast(_t(spark, data_dir).forecast_responses).select(
        "response_id", "temperature_k", "wind_speed", "precipitation_code", "reject_reason")


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.extract_forecast(_t(spark, data_dir).forecast_responses).filter(F.col("reject_reason").isNull())


def kelvin_to_celsius_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole degrees Celsius of each usable response's first temperature."""
    return _usable(spark, data_dir).select("response_id", "temperature_k",
                                           kelvin_to_celsius("temperature_k").alias("celsius"))


def round_wind_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable response's first wind speed rounded to one decimal by its binary value."""
    return _usable(spark, data_dir).select("response_id", "wind_speed", round_wind("wind_speed").alias("wind_rounded"))


def precipitation_label_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label of each usable response's precipitation code."""
    return _usable(spark, data_dir).select("response_id", "precipitation_code",
                                           precipitation_label("precipitation_code").alias("label"))


def hourly_town_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """An hour-by-hour series for every town; hours without a fetch come from the further hours of earlier forecasts."""
    return fc.hourly_town_forecast(fc.forecast_hours(_t(spark, data_dir).forecast_responses))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature error of the service's forecasts for each number of hours ahead."""
    return fc.forecast_accuracy(fc.forecast_hours(_t(spark, data_dir).forecast_responses))


def to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven message fields of every usable response."""
    return fc.to_messages(fc.extract_forecast(_t(spark, data_dir).forecast_responses))


def _stored(rows: DataFrame, path: str, *partitions: str) -> DataFrame:
    """``rows`` written to a new folder and read back, so later steps don't repeat the work behind them."""
    rows.write.partitionBy(*partitions).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTF-8 JSON message bytes of every usable response, written to a text folder for publishing."""
    run = new_run_dir(spark, "encoded")
    encoded = _stored(fc.encode_messages(to_messages(spark, data_dir)).select("response_id", "value"), f"{run}/messages")
    write_text_messages(encoded, f"{run}/outbox")
    return encoded


def _response_events(aside: DataFrame) -> DataFrame:
    """One event-log line for each response set aside."""
    event = F.when(F.col("reason") == "http_error", "response_http_error").otherwise("response_unusable")
    return aside.select(format_log_time("fetched_at").alias("timestamp"), event.alias("event"),
                        F.col("response_id").cast("string").alias("details"))


def convert_responses(spark: SparkSession, data_dir: str, missing: str = "zero") -> tuple[DataFrame, DataFrame]:
    """Turn responses into messages, and set the others aside.

    Each body is parsed once. Writes the messages as text for publishing, the
    responses set aside as a quarantine table with body and reason, and one
    event-log line for each of them. Returns the messages and the quarantine.
    """
    responses = _t(spark, data_dir).forecast_responses
    run = new_run_dir(spark, "forecast-to-messages")
    extracted = fc.extract_forecast(responses, missing, keep=("http_status", "body"))
    extracted = _stored(extracted.withColumn("body", F.when(F.col("reject_reason").isNotNull(), F.col("body"))), f"{run}/extracted")
    aside = _stored(fc.set_aside(responses, extracted), f"{run}/quarantine")
    messages = fc.encode_messages(fc.to_messages(extracted))
    write_text_messages(messages.select("response_id", "value"), f"{run}/outbox")
    write_event_log(_response_events(aside), f"{run}/event_log")
    return messages, aside


def forecast_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable responses as wire messages with their bytes; the others go to the quarantine and the event log."""
    return convert_responses(spark, data_dir)[0].select(
        "response_id", "city", "latitude", "longitude", "temperature", "wind_speed", "precipitation", "updated_time", "value")


def response_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The responses that gave no message, as stored with body and reason when all were converted."""
    return convert_responses(spark, data_dir)[1]


# ---------------------------------------------------------------- message topic

def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir).raw_messages


def relay_valid_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered record with ``passed``: valid UTF-8 holding one JSON value.

    Records are written unchanged, those that pass to the folder
    ``passed=true`` for the next consumer and the others beside them.
    """
    relayed = msg.relay_valid_json(_raw(spark, data_dir)).select("message_id", "value", "passed")
    return _stored(relayed, new_run_dir(spark, "relayed"), "passed")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passing records decoded into stored field names, with the ingest time."""
    relayed = msg.relay_valid_json(_raw(spark, data_dir)).filter("passed")
    return msg.decode_messages(relayed)


def resolve_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading time of each passing record, or its arrival time when the wire time is unusable."""
    from vejrlake.functions.timefmt import resolve_time
    relayed = (msg.relay_valid_json(_raw(spark, data_dir)).filter("passed")
               .withColumn("_payload", msg.parse_payload("value")))
    texts = relayed.select("message_id", "received_at", msg.decode_payload("_payload")["recorded_at"].alias("_text"))
    at, imputed = resolve_time("_text", "received_at")
    return texts.select("message_id", at.alias("recorded_at"), imputed.alias("time_imputed"))


def to_stored_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperatures and winds of passing records rounded to the stored type, overflow flagged."""
    return msg.stored_decimals(decode_messages(spark, data_dir))


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered record classified; copies of a message id classify identically."""
    return msg.classify_messages(_raw(spark, data_dir))


def validate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject reason (null when accepted) of every distinct message id; the written table keeps the bytes of rejects."""
    value = F.when(F.col("reject_reason").isNotNull(), F.col("value")).alias("value")
    judged = msg.one_per_message(_classified(spark, data_dir).select("message_id", "received_at", "reject_reason", value))
    return _stored(judged, new_run_dir(spark, "validated")).select("message_id", "reject_reason")


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected message ids per arrival date and reason."""
    rejected = msg.one_per_message(_classified(spark, data_dir).filter(F.col("reject_reason").isNotNull())
                                   .select("message_id", "received_at", "reject_reason"))
    return (rejected.groupBy(F.to_date("received_at").alias("received_date"), "reject_reason")
            .agg(F.count(F.lit(1)).alias("messages")))


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted readings, copies included (callers that count readings remove them)."""
    return msg.accepted_readings(_classified(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading date, accepted readings that arrived on a later day and the largest lag in days."""
    acc = (msg.one_per_message(_accepted(spark, data_dir).select("message_id", "recorded_at", "received_at",
                                                                  "time_imputed"))
           .withColumn("recorded_date", F.to_date("recorded_at")))
    lag = F.datediff(F.to_date("received_at"), F.col("recorded_date"))
    late = acc.filter(~F.col("time_imputed") & (lag > 0))
    return (late.groupBy("recorded_date")
            .agg(F.count(F.lit(1)).alias("late_readings"), F.max(lag).cast("int").alias("max_lag_days")))


def approx_active_towns(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct town names among accepted messages per arrival date.

    A HyperLogLog sketch per day (mergeable, fixed size) instead of shipping
    every name to one place; small days stay exact in the sketch's list mode.
    """
    acc = _accepted(spark, data_dir)
    sketch = F.hll_sketch_agg("city", lg_config_k)
    return (acc.groupBy(F.to_date("received_at").alias("received_date"))
            .agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("towns")))


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """New ids for town names first seen in accepted messages."""
    t = _t(spark, data_dir)
    return tw.assign_ids(_accepted(spark, data_dir), t.city).select("name", "first_message_id", "id")


def town_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted town names that differ from a registered one only by case, padding or Unicode form."""
    names = (msg.one_per_message(_accepted(spark, data_dir).select("message_id", "city"))
             .groupBy(F.col("city").alias("message_city")).agg(F.count(F.lit(1)).alias("messages")))
    return tw.name_variants(names, _t(spark, data_dir).city)


_EVENT_OF_REASON = {"bad_json": "message_bad_json", "null_city": "message_null_city",
                    "long_city": "message_long_city", "bad_status": "message_bad_status",
                    "overflow": "message_overflow"}


def reject_log(spark: SparkSession, data_dir: str, log: str | None = None) -> DataFrame:
    """Event-log lines for every set-aside response and rejected message.

    They are appended to the CSV log in the folder ``log`` (a new one by
    default), and the whole log is returned.
    """
    t = _t(spark, data_dir)
    extracted = fc.extract_forecast(t.forecast_responses, keep=("http_status", "body"))
    mapping = F.create_map(*[F.lit(x) for kv in _EVENT_OF_REASON.items() for x in kv])
    rejected = (msg.one_per_message(_classified(spark, data_dir).filter(F.col("reject_reason").isNotNull())
                                    .select("message_id", "received_at", "reject_reason"))
                .select(format_log_time("received_at").alias("timestamp"),
                        F.element_at(mapping, F.col("reject_reason")).alias("event"),
                        F.col("message_id").cast("string").alias("details")))
    log = log or new_run_dir(spark, "event-log")
    write_event_log(_response_events(fc.set_aside(t.forecast_responses, extracted)).unionByName(rejected), log)
    return spark.read.schema("timestamp string, event string, details string").option("header", "true").csv(log)
