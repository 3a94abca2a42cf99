"""Dashboard views: joined history, stored reports with names, latest readings, town list."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vejrlake.functions.aggregate import exact_avg
from vejrlake.functions.convert import decimal_text
from vejrlake.functions.timefmt import to_local_time
from vejrlake.operators.joins import dense_numbering, small_side
from vejrlake.operators.readings import READING_COLUMNS, filter_month
from vejrlake.schemas import LOCAL_TZ, TEMP


def weather_view(weather: DataFrame, weather_data: DataFrame, city: DataFrame) -> DataFrame:
    """Town, country, time and measures of every link whose reading and town exist; newest first."""
    towns = small_side(city.select(F.col("id").alias("city_id"), F.col("name").alias("city"), "country"))
    links = weather.select(F.col("weather_data_id").alias("id"), "city_id")
    joined = links.join(weather_data.select("id", *READING_COLUMNS), "id").join(towns, "city_id")
    return (joined.select("city", "country", *READING_COLUMNS)
            .orderBy(F.col("recorded_at").desc()))


def _named_daily(daily: DataFrame, city: DataFrame, name_col: str) -> DataFrame:
    towns = small_side(city.select(F.col("id").alias("city_id"), F.col("name").alias(name_col)))
    return daily.join(towns, "city_id", "inner").select(
        "report_date", "city_id", name_col, "min_temp", "max_temp", "avg_temp")


def daily_reports(daily: DataFrame, city: DataFrame, day: dt.date | str | None = None) -> DataFrame:
    """Stored daily rows with town names for one date or all; newest date first, then name."""
    rows = daily if day is None else daily.filter(F.col("report_date") == F.lit(dt.date.fromisoformat(str(day))))
    return (_named_daily(rows, city, "city_name")
            .orderBy(F.col("report_date").desc(), F.col("city_name").asc()))


def daily_reports_for_month(daily: DataFrame, city: DataFrame, year: int, month: int) -> DataFrame:
    """Stored daily rows of one calendar month with the town name in column ``city``."""
    return _named_daily(filter_month(daily, year, month, column="report_date"), city, "city")


def order_report(named_daily: DataFrame) -> DataFrame:
    """1-based ``position`` of each daily row: newest date first, then name (binary), then town id.

    Positions come from :func:`dense_numbering`, which sorts by range
    partitions and adds per-partition offsets instead of a single-task window.
    """
    keyed = named_daily.withColumn("_neg_day", -F.datediff(F.col("report_date"), F.lit(dt.date(1970, 1, 1))))
    numbered = dense_numbering(keyed, ["_neg_day", "city_name", "city_id"], start=0, name="position")
    return numbered.select("position", "report_date", "city_id", "city_name", "min_temp", "max_temp", "avg_temp")


def monthly_report(avgs: DataFrame, extremes: DataFrame, city: DataFrame,
                   year: int | None = None, month: int | None = None) -> DataFrame:
    """Status means of a month (or every month), each row carrying the month's extremes with town names.

    Extremes and names are left-joined, so a month without an extremes row keeps
    its status rows with null extremes. Ordered by month, then status text.
    """
    if (year is None) != (month is None):
        raise ValueError("give both a year and a month, or neither")
    rows = avgs
    if year is not None and month is not None:
        rows = filter_month(avgs, year, month, column="report_month")
    towns = small_side(city.select(F.col("id").alias("_cid"), F.col("name").alias("_name")))
    ext = extremes
    if year is not None and month is not None:
        ext = filter_month(extremes, year, month, column="report_month")
    ext = (ext.join(towns.select(F.col("_cid").alias("min_city_id"), F.col("_name").alias("min_city")),
                    "min_city_id", "left")
           .join(towns.select(F.col("_cid").alias("max_city_id"), F.col("_name").alias("max_city")),
                 "max_city_id", "left"))
    joined = rows.join(ext, "report_month", "left")
    return (joined.select("report_month", "weather_status", "avg_temp", "min_city", "min_temp",
                          "min_recorded_at", "max_city", "max_temp", "max_recorded_at")
            .orderBy("report_month", "weather_status"))


def latest_weather(weather: DataFrame, weather_data: DataFrame) -> DataFrame:
    """The newest reading of every town id with links: latest time, ties to the highest reading id.

    ``max_by`` over a (time, id) key is a partial aggregate, so a busy town is
    reduced map-side rather than sorted in one task.
    """
    links = weather.select(F.col("weather_data_id").alias("id"), "city_id")
    joined = links.join(weather_data.select("id", *READING_COLUMNS), "id")
    best = (joined.groupBy("city_id")
            .agg(F.max_by(F.struct("id", *READING_COLUMNS), F.struct("recorded_at", "id")).alias("r")))
    return best.select("city_id", "r.id", *[F.col(f"r.{c}").alias(c) for c in READING_COLUMNS])


def format_latest(latest: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Map-card labels of each town's latest reading: local time, temperature, wind, status, N/A for nulls."""
    na = F.lit("N/A")
    return latest.select(
        "city_id",
        F.coalesce(F.date_format(to_local_time("recorded_at", tz), "HH:mm dd/MM-yyyy"), na).alias("updated_label"),
        F.coalesce(decimal_text("temperature_celsius"), na).alias("temperature_label"),
        F.coalesce(F.concat(decimal_text("wind_speed_ms"), F.lit(" m/s")), na).alias("wind_label"),
        F.coalesce(F.col("weather_status"), na).alias("status_label"),
    )


def list_cities(city: DataFrame) -> DataFrame:
    """Every registered town with its coordinates as numbers and its id."""
    return city.select("name", F.col("latitude").cast("double").alias("lat"),
                       F.col("longitude").cast("double").alias("lon"), "id")


def map_snapshot(towns: DataFrame, latest: DataFrame, profile: DataFrame) -> DataFrame:
    """Each town with its latest reading and the 24 hourly temperatures of a day graph; nulls where it has none."""
    graph = profile.groupBy("city_id").agg(F.sort_array(F.collect_list(F.struct("recorded_hour", "avg_temp"))).alias("_hours"))
    no_hours = F.array_repeat(F.lit(None).cast(TEMP), 24)
    return (towns.join(latest.withColumnRenamed("id", "reading_id"), "city_id", "left").join(graph, "city_id", "left")
            .select("city_id", "name", "lat", "lon", "reading_id", *READING_COLUMNS,
                    F.coalesce(F.col("_hours.avg_temp"), no_hours).alias("hourly_temp")))


def status_means(weather_data: DataFrame) -> DataFrame:
    """Count of temperatures and their exact mean per stored status (null status is a group)."""
    return (weather_data.groupBy("weather_status")
            .agg(F.count("temperature_celsius").alias("n"), exact_avg("temperature_celsius").alias("avg_temp")))
