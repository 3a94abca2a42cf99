"""The reading history: links, readings and towns joined into one fact.

The history is stored as readings (``weather_data``), links from readings to
towns (``weather``) and towns (``city``). Two views of it are used:

* :func:`load_observations` - one row per distinct (reading, town) link whose
  reading exists, town ids kept even when the town is gone; the observation
  fact that filters start from.
* :func:`town_readings` - every link whose reading and town both exist, a
  repeated link counting twice, with the town name; what the reports use.

Both join links to readings on the reading id (a shuffle join of two large
tables) and never carry more columns than the caller asks for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vejrlake.functions.timefmt import day_bounds, local_day_bounds, month_bounds
from vejrlake.operators.joins import small_side
from vejrlake.schemas import LOCAL_TZ, OBSERVATIONS

READING_COLUMNS = ("recorded_at", "temperature_celsius", "wind_speed_ms", "weather_status")


def linked_readings(weather: DataFrame, weather_data: DataFrame) -> DataFrame:
    """Every link joined to its reading: ``id, city_id`` plus the reading columns (repeats kept)."""
    links = weather.select(F.col("weather_data_id").alias("id"), "city_id")
    return links.join(weather_data.select("id", *READING_COLUMNS), "id", "inner")


def load_observations(weather: DataFrame, weather_data: DataFrame) -> DataFrame:
    """The observation fact: one row per distinct link whose reading exists, plus ``recorded_date``.

    Removing repeats after the join reuses its partitioning by reading id, and
    as it compares whole rows, filters on time still reach the readings' scan.
    """
    joined = linked_readings(weather, weather_data).distinct()
    return joined.select(*[F.col(f.name) for f in OBSERVATIONS.fields if f.name != "recorded_date"],
                         F.to_date("recorded_at").alias("recorded_date"))


def town_readings(weather: DataFrame, weather_data: DataFrame, city: DataFrame,
                  with_name: bool = True) -> DataFrame:
    """Links whose reading and town both exist, repeated links counted twice.

    Columns: ``id, city_id, [city_name,] recorded_at, temperature_celsius,
    wind_speed_ms, weather_status``. The town table is broadcast when small.
    """
    towns = city.select(F.col("id").alias("city_id"), F.col("name").alias("city_name"))
    if not with_name:
        towns = towns.select("city_id")
    return linked_readings(weather, weather_data).join(small_side(towns), "city_id", "inner")


def filter_day(obs: DataFrame, day: dt.date | str | None = None, city_id: int | None = None,
               column: str = "recorded_at") -> DataFrame:
    """Rows of one UTC date and optionally one town; a null parameter means no filter.

    The date is applied as a half-open range on the timestamp so it reaches the
    Parquet scan as a pushed filter.
    """
    out = obs
    if day is not None:
        start, end = day_bounds(day)
        out = out.filter((F.col(column) >= F.lit(start).cast("timestamp_ntz"))
                         & (F.col(column) < F.lit(end).cast("timestamp_ntz")))
    if city_id is not None:
        out = out.filter(F.col("city_id") == F.lit(int(city_id)))
    return out


def filter_month(obs: DataFrame, year: int, month: int, column: str = "recorded_at") -> DataFrame:
    """Rows of one calendar month, as a half-open timestamp range; month must be 1-12."""
    start, end = month_bounds(year, month)
    c = F.col(column)
    if dict(obs.dtypes).get(column) == "date":
        return obs.filter((c >= F.lit(start.date())) & (c < F.lit(end.date())))
    return obs.filter((c >= F.lit(start).cast("timestamp_ntz")) & (c < F.lit(end).cast("timestamp_ntz")))


def filter_local_day(obs: DataFrame, day: dt.date | str, tz: str = LOCAL_TZ,
                     city_id: int | None = None, column: str = "recorded_at") -> DataFrame:
    """Rows whose UTC time falls on one local calendar day (23, 24 or 25 hours long)."""
    start, end = local_day_bounds(day, tz)
    out = obs.filter((F.col(column) >= start) & (F.col(column) < end))
    if city_id is not None:
        out = out.filter(F.col("city_id") == F.lit(int(city_id)))
    return out
