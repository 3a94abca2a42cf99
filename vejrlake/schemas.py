"""Declared schemas and fixed vocabularies.

Every table is read with a declared schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Weather statuses the store accepts, in their declared (tie-break) order.
STATUSES = ("Drizzle", "Rain", "Snow", "Freezing drizzle", "Freezing rain", "Graupel", "Hail")

# Labels of the forecast service's precipitation codes 0-7; any other code is UNKNOWN_LABEL.
PRECIPITATION_LABELS = (
    "Drizzle", "Rain", "Sleet", "Snow", "Freezing drizzle", "Freezing rain", "Graupel", "Hail",
)
UNKNOWN_LABEL = "Unknown"

# Forecast parameters requested per town and hour, in request order.
FORECAST_PARAMETERS = ("temperature-0m", "wind-speed-10m", "precipitation-type")

LOCAL_TZ = "Europe/Copenhagen"
DEFAULT_COUNTRY = "Denmark"
MAX_CITY_CHARS = 100

# Wire layout of reading times in messages, and the event-log layout.
WIRE_TIME_FORMAT = "dd/MM-yyyy-HH:mm"
LOG_TIME_FORMAT = "dd/MM-yyyy-HH:mm:ss"

TEMP = T.DecimalType(5, 2)
COORD = T.DecimalType(9, 6)

LOCATIONS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("lat", T.StringType()),
    T.StructField("lng", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("iso2", T.StringType()),
    T.StructField("admin_name", T.StringType()),
    T.StructField("population", T.StringType()),
])

FORECAST_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

RAW_MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("src_offset", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("value", T.BinaryType()),
])

CITY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("latitude", COORD),
    T.StructField("longitude", COORD),
])

WEATHER_DATA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("temperature_celsius", TEMP),
    T.StructField("wind_speed_ms", TEMP),
    T.StructField("weather_status", T.StringType()),
])

WEATHER = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("weather_data_id", T.LongType()),
])

DAILY_REPORT = T.StructType([
    T.StructField("report_date", T.DateType()),
    T.StructField("city_id", T.LongType()),
    T.StructField("min_temp", TEMP),
    T.StructField("max_temp", TEMP),
    T.StructField("avg_temp", TEMP),
])

MONTHLY_AVG_BY_STATUS = T.StructType([
    T.StructField("report_month", T.DateType()),
    T.StructField("weather_status", T.StringType()),
    T.StructField("avg_temp", TEMP),
])

MONTHLY_EXTREMES = T.StructType([
    T.StructField("report_month", T.DateType()),
    T.StructField("min_city_id", T.LongType()),
    T.StructField("min_temp", TEMP),
    T.StructField("min_recorded_at", T.TimestampNTZType()),
    T.StructField("max_city_id", T.LongType()),
    T.StructField("max_temp", TEMP),
    T.StructField("max_recorded_at", T.TimestampNTZType()),
])

# The observation fact: a reading with its town id and date.
OBSERVATIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("city_id", T.LongType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("temperature_celsius", TEMP),
    T.StructField("wind_speed_ms", TEMP),
    T.StructField("weather_status", T.StringType()),
    T.StructField("recorded_date", T.DateType()),
])

# Accepted message readings as the ingest writes them.
INGESTED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("city_id", T.LongType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("temperature_celsius", TEMP),
    T.StructField("wind_speed_ms", TEMP),
    T.StructField("weather_status", T.StringType()),
    T.StructField("time_imputed", T.BooleanType()),
    T.StructField("recorded_date", T.DateType()),
])

# JSON payload of a message; every field is kept as a variant so its JSON type can be checked.
MESSAGE_PAYLOAD_DDL = (
    "city variant, latitude variant, longitude variant, temperature variant, "
    "wind_speed variant, precipitation variant, updated_time variant"
)

TABLE_SCHEMAS = {
    "locations": LOCATIONS,
    "forecast_responses": FORECAST_RESPONSES,
    "raw_messages": RAW_MESSAGES,
    "city": CITY,
    "weather_data": WEATHER_DATA,
    "weather": WEATHER,
    "daily_report": DAILY_REPORT,
    "monthly_avg_by_status": MONTHLY_AVG_BY_STATUS,
    "monthly_extremes": MONTHLY_EXTREMES,
}
