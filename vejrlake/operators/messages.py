"""From message bytes to validated readings.

relay -> decode -> resolve time -> validate. Each step adds columns to the
record, so one pass over the records yields accepted readings and rejects
with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vejrlake.functions.convert import does_not_fit, to_stored_decimal
from vejrlake.functions.jsontext import json_ok
from vejrlake.functions.timefmt import resolve_time
from vejrlake.operators.layout import keep_computed, spread_for_cpu
from vejrlake.schemas import MAX_CITY_CHARS, MESSAGE_PAYLOAD_DDL, STATUSES, TEMP

_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

# Reject reasons in the order they are checked.
REJECT_REASONS = ("bad_json", "null_city", "long_city", "bad_status", "overflow")


def relay_valid_json(raw: DataFrame) -> DataFrame:
    """Add ``passed``: the record bytes are valid UTF-8 holding exactly one JSON value."""
    return keep_computed(raw.withColumn("passed", json_ok("value")))


def _text_field(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def _number_field(v: Column) -> Column:
    return F.when(F.schema_of_variant(v).rlike(_NUMERIC_TYPES), F.variant_get(v, "$", "double"))


def utc_now() -> Column:
    """The processing time as a UTC wall-clock timestamp."""
    return F.convert_timezone(None, F.lit("UTC"), F.current_timestamp())


def parse_payload(value: Column | str = "value") -> Column:
    """The message text parsed once into a struct of variant fields (one per payload key)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.from_json(v.cast("string"), MESSAGE_PAYLOAD_DDL)


def decode_payload(payload: Column | str = "_payload") -> dict[str, Column]:
    """The seven payload fields under their stored names, typed leniently, from a parsed payload column.

    Each field's JSON type is checked: a field of the wrong JSON type (a quoted
    number, a numeric town) or an absent one is null while the others are
    kept, and a value that is not an object gives nulls throughout. Text is
    kept exactly. Pass the name of a column holding :func:`parse_payload` so
    the text is parsed once however many fields are read.
    """
    p = F.col(payload) if isinstance(payload, str) else payload
    return {
        "city": _text_field(p["city"]),
        "latitude": _number_field(p["latitude"]),
        "longitude": _number_field(p["longitude"]),
        "temperature_celsius": _number_field(p["temperature"]),
        "wind_speed_ms": _number_field(p["wind_speed"]),
        "weather_status": _text_field(p["precipitation"]),
        "recorded_at": _text_field(p["updated_time"]),
    }


def decode_messages(relayed: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Passing records with the payload decoded under stored names and an ingest time."""
    fields = decode_payload("_payload")
    stamp = ingested_at if ingested_at is not None else utc_now()
    return (relayed.withColumn("_payload", parse_payload("value"))
            .select("message_id", *[c.alias(n) for n, c in fields.items()], stamp.alias("ingested_at")))


def classify_messages(raw: DataFrame, statuses: tuple[str, ...] = STATUSES) -> DataFrame:
    """Every record with its decoded fields, resolved time and ``reject_reason``.

    Adds ``passed``, the seven decoded fields (``recorded_text`` holds the
    wire time), ``recorded_at`` (parsed, else ``received_at``),
    ``time_imputed``, the stored decimals ``temperature``/``wind``/``lat``/
    ``lon`` and ``reject_reason`` (null when accepted). The JSON check runs
    first and decoding only reads records that passed it.
    """
    return _classified(spread_for_cpu(raw), statuses)


def _classified(raw: DataFrame, statuses: tuple[str, ...]) -> DataFrame:
    relayed = relay_valid_json(raw).withColumn(
        "_payload", F.when(F.col("passed"), parse_payload("value")))
    fields = decode_payload("_payload")
    decoded = relayed.select(
        "*", *[c.alias("recorded_text" if n == "recorded_at" else n) for n, c in fields.items()]).drop("_payload")
    recorded_at, imputed = resolve_time("recorded_text", "received_at")
    out = decoded.select(
        "*", recorded_at.alias("recorded_at"), imputed.alias("time_imputed"),
        to_stored_decimal("temperature_celsius").alias("temperature"),
        to_stored_decimal("wind_speed_ms").alias("wind"),
        to_stored_decimal("latitude", 9, 6).alias("lat"),
        to_stored_decimal("longitude", 9, 6).alias("lon"))
    return keep_computed(out.withColumn("reject_reason", reject_reason(statuses)))


def reject_reason(statuses: tuple[str, ...] = STATUSES) -> Column:
    """The first store rule a decoded record breaks, or null; ``statuses`` is the accepted set."""
    city = F.col("city")
    status = F.col("weather_status")
    overflow = (does_not_fit("temperature_celsius") | does_not_fit("wind_speed_ms")
                | does_not_fit("latitude", 9, 6) | does_not_fit("longitude", 9, 6))
    return (F.when(~F.col("passed"), F.lit("bad_json"))
            .when(city.isNull(), F.lit("null_city"))
            .when(F.length(city) > MAX_CITY_CHARS, F.lit("long_city"))
            .when(status.isNotNull() & ~status.isin(*statuses), F.lit("bad_status"))
            .when(overflow, F.lit("overflow")))


def judged_messages(raw: DataFrame, statuses: tuple[str, ...] = STATUSES) -> DataFrame:
    """Each distinct message once, classified as accepted or rejected, with the number of its ``copies``.

    Message bytes are carried on only for rejected messages. Copies are put
    together before anything is parsed, by tasks that each get a small share of
    the records however large the files are that these come from.
    """
    once = raw.repartition("message_id").groupBy("message_id").agg(
        F.first(F.struct("received_at", "value")).alias("_record"), F.count(F.lit(1)).alias("copies"))
    classified = _classified(once.select("message_id", "_record.*", "copies"), statuses)
    return classified.select(
        "message_id", F.when(F.col("reject_reason").isNotNull(), F.col("value")).alias("value"), "reject_reason", *accepted_columns(),
        F.to_date("recorded_at").alias("recorded_date"), F.to_date("received_at").alias("received_date"), "copies")


def accepted_columns() -> list[Column]:
    """A classified record's fields under the names and types of stored readings."""
    return [F.col("city"), F.col("lat").alias("latitude"), F.col("lon").alias("longitude"),
            F.col("recorded_at"), F.col("temperature").cast(TEMP).alias("temperature_celsius"),
            F.col("wind").cast(TEMP).alias("wind_speed_ms"), F.col("weather_status"), F.col("time_imputed"), F.col("received_at")]


def accepted_readings(classified: DataFrame) -> DataFrame:
    """Accepted records as readings with stored types (town name not yet resolved to an id)."""
    return (classified.filter(F.col("reject_reason").isNull())
            .select("message_id", *accepted_columns()))


def rejected_records(classified: DataFrame) -> DataFrame:
    """Rejected records with their bytes and reason, for the quarantine."""
    return (classified.filter(F.col("reject_reason").isNotNull())
            .select("message_id", "value", "reject_reason", "received_at"))


def one_per_message(rows: DataFrame) -> DataFrame:
    """One row per message id.

    Records delivered twice are identical copies, so they classify identically;
    removing copies after classification shuffles the narrow result rows
    (readings, reasons) instead of the raw message bytes.
    """
    return rows.dropDuplicates(["message_id"])


def stored_decimals(decoded: DataFrame) -> DataFrame:
    """Temperatures and winds rounded to the stored type, with an overflow flag."""
    return decoded.select(
        "message_id",
        to_stored_decimal("temperature_celsius").alias("temperature"),
        to_stored_decimal("wind_speed_ms").alias("wind"),
        (does_not_fit("temperature_celsius") | does_not_fit("wind_speed_ms")).alias("overflow"))

