"""Hourly and time-of-day views for the day graph and the hourly lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vejrlake.functions.aggregate import exact_avg
from vejrlake.functions.timefmt import hour_text, to_local_time
from vejrlake.operators.readings import filter_day, filter_local_day
from vejrlake.operators.reports import summarise_groups
from vejrlake.schemas import LOCAL_TZ, TEMP

HOURS = 24


def hourly_weather(readings: DataFrame, day: dt.date | str, city_id: int | None = None) -> DataFrame:
    """Raw readings of one UTC day tagged with their hour ``HH:00:00``, not aggregated.

    ``readings`` must carry ``city_name``. Ordered by town name, then hour.
    """
    rows = filter_day(readings, day, city_id)
    return (rows.select("city_id", "city_name", hour_text("recorded_at").alias("recorded_hour"),
                        "temperature_celsius", "wind_speed_ms", "weather_status")
            .orderBy("city_name", "recorded_hour"))


def hourly_avg(hourly_rows: DataFrame) -> DataFrame:
    """Exact mean temperature and wind and dominant status per town and hour of the input rows."""
    out = summarise_groups(hourly_rows, ["city_id", "city_name", "recorded_hour"])
    return (out.select("city_id", "city_name", "recorded_hour", "avg_temp", "avg_wind", "dominant_status")
            .orderBy("city_name", "recorded_hour"))


def hourly_avg_all_days(readings: DataFrame) -> DataFrame:
    """The hourly summary for every town, UTC date and hour of the history."""
    out = summarise_groups(readings, ["city_id", F.to_date("recorded_at").alias("report_date"),
                                      hour_text("recorded_at").alias("recorded_hour")])
    return out.select("city_id", "report_date", "recorded_hour", "avg_temp", "avg_wind", "dominant_status")


def local_time_avg(readings: DataFrame, day: dt.date | str, tz: str = LOCAL_TZ,
                   city_id: int | None = None) -> DataFrame:
    """Exact mean temperature per town and local wall-clock time of day on one local day.

    Readings at the same wall time in both passes of a repeated autumn hour
    share a row.
    """
    rows = filter_local_day(readings, day, tz, city_id)
    local = F.date_format(to_local_time("recorded_at", tz), "HH:mm:ss")
    return (rows.groupBy("city_id", "city_name", local.alias("local_time"))
            .agg(exact_avg("temperature_celsius").alias("avg_temp")))


def expand_hours(per_hour: DataFrame, value_cols: list[str], key: str = "city_id",
                 hour: str = "recorded_hour") -> DataFrame:
    """Expand per-hour rows to hours 0-23 for every key present, null where an hour is absent.

    Each key's (at most 24) hour rows are gathered into a map with one
    aggregation and read back over ``sequence(0, 23)``, so there is one shuffle
    and no join.
    """
    gathered = (per_hour.groupBy(key)
                .agg(F.map_from_entries(F.collect_list(F.struct(F.col(hour).cast("int"),
                                                                F.struct(*value_cols)))).alias("_hours")))
    slots = gathered.select(key, "_hours", F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1))).alias(hour))
    looked = slots.select(key, F.col(hour).cast("int").alias(hour),
                          F.element_at("_hours", F.col(hour)).alias("_v"))
    return looked.select(key, hour, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def fill_hours(hourly: DataFrame) -> DataFrame:
    """Hourly town averages of a day expanded to all 24 hours (``recorded_hour`` as an integer)."""
    per_hour = hourly.select("city_id", F.substring("recorded_hour", 1, 2).cast("int").alias("recorded_hour"),
                             "avg_temp", "avg_wind", "dominant_status")
    return expand_hours(per_hour, ["avg_temp", "avg_wind", "dominant_status"])


def _profile_frame(per_hour: DataFrame) -> DataFrame:
    filled = expand_hours(per_hour, ["avg_temp"])
    return filled.select("city_id", "recorded_hour", "avg_temp",
                         F.lit(None).cast(TEMP).alias("avg_wind"),
                         F.lit(None).cast("string").alias("dominant_status"))


def temperature_profile(local_avgs: DataFrame) -> DataFrame:
    """The day graph: per town and local hour, the mean of the latest time of day in that hour.

    A null mean shows as 0; an hour without any time of day stays null.
    """
    per_hour = (local_avgs
                .groupBy("city_id", F.substring("local_time", 1, 2).cast("int").alias("recorded_hour"))
                .agg(F.max_by("avg_temp", "local_time").alias("avg_temp"))
                .withColumn("avg_temp", F.coalesce(F.col("avg_temp"), F.lit(0).cast(TEMP))))
    return _profile_frame(per_hour)


def temperature_profile_mean(readings: DataFrame, day: dt.date | str, tz: str = LOCAL_TZ,
                             city_id: int | None = None) -> DataFrame:
    """The day graph with the exact mean of each local hour (0 when an hour has no temperature)."""
    rows = filter_local_day(readings, day, tz, city_id)
    per_hour = (rows.groupBy("city_id", F.hour(to_local_time("recorded_at", tz)).alias("recorded_hour"))
                .agg(exact_avg("temperature_celsius").alias("avg_temp"))
                .withColumn("avg_temp", F.coalesce(F.col("avg_temp"), F.lit(0).cast(TEMP))))
    return _profile_frame(per_hour)
