"""Report and dashboard jobs over a data folder.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame; nothing is collected. Parameters default to the values the
dashboard uses. Where a job's result can be stated in SQL, a DuckDB query over
the same tables sits beside it as ``<NAME>_SQL`` and the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vejrlake.functions.aggregate import duckdb_exact_avg as _avg
from vejrlake.functions.aggregate import exact_avg as exact_avg_column
from vejrlake.functions.convert import format_log_time, format_wire_time
from vejrlake.functions.timefmt import time_buckets, to_local_time
from vejrlake.operators import hourly, neighbours, readings as rd, reports as rp, views
from vejrlake.sources.tables import Tables

DEFAULT_DAY = dt.date(2024, 3, 31)
DEFAULT_LOCAL_DAY = dt.date(2024, 10, 27)

# Reading history as the reports see it: links joined to readings and towns, repeats kept.
_READINGS_SQL = """(SELECT w.weather_data_id AS id, w.city_id, c.name AS city_name, d.recorded_at,
    d.temperature_celsius, d.wind_speed_ms, d.weather_status
  FROM weather w JOIN weather_data d ON d.id = w.weather_data_id JOIN city c ON c.id = w.city_id)"""

_OBSERVATIONS_SQL = """(SELECT DISTINCT d.id, w.city_id, d.recorded_at, d.temperature_celsius,
    d.wind_speed_ms, d.weather_status, CAST(d.recorded_at AS DATE) AS recorded_date
  FROM weather w JOIN weather_data d ON d.id = w.weather_data_id)"""


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def _readings(t: Tables, with_name: bool = True) -> DataFrame:
    return rd.town_readings(t.weather, t.weather_data, t.city, with_name=with_name)


def observations(t: Tables) -> DataFrame:
    return rd.load_observations(t.weather, t.weather_data)


# ---------------------------------------------------------------- daily and monthly reports

def daily_stats(spark: SparkSession, data_dir: str, day: dt.date | str | None = None) -> DataFrame:
    """Min, max and exact mean temperature per town and UTC date over the stored history."""
    return rp.daily_stats(_readings(_tables(spark, data_dir), with_name=False), day).select(
        "city_id", "report_date", "min_temp", "max_temp", "avg_temp")


DAILY_STATS_SQL = f"""SELECT city_id, CAST(recorded_at AS DATE) AS report_date,
  min(temperature_celsius) AS min_temp, max(temperature_celsius) AS max_temp,
  {_avg('temperature_celsius')} AS avg_temp
FROM {_READINGS_SQL} r GROUP BY 1, 2"""


def local_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily min, max and exact mean per town by Copenhagen calendar day."""
    return rp.local_daily_stats(_readings(_tables(spark, data_dir), with_name=False)).select(
        "city_id", "report_date", "min_temp", "max_temp", "avg_temp")


LOCAL_DAILY_STATS_SQL = f"""SELECT city_id,
  CAST(timezone('Europe/Copenhagen', timezone('UTC', recorded_at)) AS DATE) AS report_date,
  min(temperature_celsius) AS min_temp, max(temperature_celsius) AS max_temp,
  {_avg('temperature_celsius')} AS avg_temp
FROM {_READINGS_SQL} r GROUP BY 1, 2"""


def status_monthly_avg(spark: SparkSession, data_dir: str, year: int | None = None,
                       month: int | None = None) -> DataFrame:
    """Exact mean temperature per calendar month and status over all towns."""
    return rp.monthly_avg_by_status(_readings(_tables(spark, data_dir), with_name=False), year, month)


STATUS_MONTHLY_AVG_SQL = f"""SELECT * FROM (
  SELECT CAST(date_trunc('month', recorded_at) AS DATE) AS report_month, weather_status,
    {_avg('temperature_celsius')} AS avg_temp
  FROM {_READINGS_SQL} r WHERE weather_status IS NOT NULL GROUP BY 1, 2) WHERE avg_temp IS NOT NULL"""


def month_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coldest and warmest town-day of each month from the daily statistics."""
    return rp.month_extremes(rp.daily_stats(_readings(_tables(spark, data_dir), with_name=False)))


MONTH_EXTREMES_SQL = f"""WITH d AS (
  SELECT city_id, CAST(recorded_at AS DATE) AS report_date,
    min(temperature_celsius) AS min_temp, max(temperature_celsius) AS max_temp
  FROM {_READINGS_SQL} r GROUP BY 1, 2),
lo AS (SELECT CAST(date_trunc('month', report_date) AS DATE) AS report_month, city_id, min_temp, report_date,
  row_number() OVER (PARTITION BY date_trunc('month', report_date) ORDER BY min_temp, report_date, city_id) AS rn
  FROM d WHERE min_temp IS NOT NULL),
hi AS (SELECT CAST(date_trunc('month', report_date) AS DATE) AS report_month, city_id, max_temp, report_date,
  row_number() OVER (PARTITION BY date_trunc('month', report_date) ORDER BY max_temp DESC, report_date, city_id) AS rn
  FROM d WHERE max_temp IS NOT NULL)
SELECT lo.report_month, lo.city_id AS min_city_id, lo.min_temp, CAST(lo.report_date AS TIMESTAMP) AS min_recorded_at,
  hi.city_id AS max_city_id, hi.max_temp, CAST(hi.report_date AS TIMESTAMP) AS max_recorded_at
FROM lo JOIN hi ON lo.report_month = hi.report_month AND hi.rn = 1 WHERE lo.rn = 1"""


def dominant_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent status per town and UTC date, null counting as a status."""
    return rp.dominant_status(_readings(_tables(spark, data_dir), with_name=False))


_RANK_SQL = """CASE weather_status WHEN 'Drizzle' THEN 1 WHEN 'Rain' THEN 2 WHEN 'Snow' THEN 3
  WHEN 'Freezing drizzle' THEN 4 WHEN 'Freezing rain' THEN 5 WHEN 'Graupel' THEN 6 WHEN 'Hail' THEN 7
  WHEN NULL THEN 9 ELSE (CASE WHEN weather_status IS NULL THEN 9 ELSE 8 END) END"""

DOMINANT_STATUS_SQL = f"""SELECT city_id, report_date, weather_status AS dominant_status FROM (
  SELECT city_id, CAST(recorded_at AS DATE) AS report_date, weather_status,
    row_number() OVER (PARTITION BY city_id, CAST(recorded_at AS DATE)
                       ORDER BY count(*) DESC, {_RANK_SQL}, weather_status) AS rn
  FROM {_READINGS_SQL} r GROUP BY city_id, CAST(recorded_at AS DATE), weather_status) WHERE rn = 1"""


def daily_wind_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max and exact mean wind speed per town and UTC date: the wind side of the daily report."""
    r = _readings(_tables(spark, data_dir), with_name=False)
    return (r.groupBy("city_id", F.to_date("recorded_at").alias("report_date"))
            .agg(F.min("wind_speed_ms").alias("min_wind"), F.max("wind_speed_ms").alias("max_wind"),
                 exact_avg_column("wind_speed_ms").alias("avg_wind")))


DAILY_WIND_STATS_SQL = f"""SELECT city_id, CAST(recorded_at AS DATE) AS report_date,
  min(wind_speed_ms) AS min_wind, max(wind_speed_ms) AS max_wind, {_avg('wind_speed_ms')} AS avg_wind
FROM {_READINGS_SQL} r GROUP BY 1, 2"""


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC hours with and without readings per town-day."""
    return rp.hours_covered(_readings(_tables(spark, data_dir), with_name=False))


MISSING_HOURS_SQL = f"""SELECT city_id, CAST(recorded_at AS DATE) AS report_date,
  CAST(count(DISTINCT hour(recorded_at)) AS INTEGER) AS hours_present,
  CAST(24 - count(DISTINCT hour(recorded_at)) AS INTEGER) AS hours_missing
FROM {_READINGS_SQL} r GROUP BY 1, 2"""


def exact_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and exact mean of temperatures per stored status (null status is its own group)."""
    return views.status_means(_tables(spark, data_dir).weather_data)


EXACT_AVG_SQL = f"""SELECT weather_status, count(temperature_celsius) AS n,
  {_avg('temperature_celsius')} AS avg_temp FROM weather_data GROUP BY 1"""


def approx_temperature_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of temperature per town and month (exact count n).

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    busiest town is summarised map-side; relative rank error is 1/accuracy.
    """
    r = _readings(_tables(spark, data_dir), with_name=False).filter(F.col("temperature_celsius").isNotNull())
    q = F.percentile_approx("temperature_celsius", [0.5, 0.9], accuracy)
    out = (r.groupBy("city_id", F.trunc(F.to_date("recorded_at"), "month").alias("report_month"))
           .agg(F.count("temperature_celsius").alias("n"), q.alias("q")))
    return out.select("city_id", "report_month", "n",
                      F.col("q")[0].cast("decimal(5,2)").alias("median_temp"),
                      F.col("q")[1].cast("decimal(5,2)").alias("p90_temp"))


# ---------------------------------------------------------------- hourly and local-time views

def hourly_weather(spark: SparkSession, data_dir: str, day: dt.date | str = DEFAULT_DAY,
                   city_id: int | None = None) -> DataFrame:
    """Raw readings of one UTC day per town, tagged with their hour."""
    return hourly.hourly_weather(_readings(_tables(spark, data_dir)), day, city_id)


HOURLY_WEATHER_SQL = f"""SELECT city_id, city_name, strftime(recorded_at, '%H:00:00') AS recorded_hour,
  temperature_celsius, wind_speed_ms, weather_status
FROM {_READINGS_SQL} r WHERE CAST(recorded_at AS DATE) = DATE '2024-03-31'"""


def hourly_avg(spark: SparkSession, data_dir: str, day: dt.date | str = DEFAULT_DAY,
               city_id: int | None = None) -> DataFrame:
    """Exact mean temperature and wind and dominant status per town and UTC hour of one day."""
    return hourly.hourly_avg(hourly.hourly_weather(_readings(_tables(spark, data_dir)), day, city_id))


HOURLY_AVG_SQL = f"""WITH r AS (SELECT * FROM {_READINGS_SQL} x WHERE CAST(recorded_at AS DATE) = DATE '2024-03-31'),
s AS (SELECT city_id, city_name, strftime(recorded_at, '%H:00:00') AS recorded_hour,
  {_avg('temperature_celsius')} AS avg_temp, {_avg('wind_speed_ms')} AS avg_wind
  FROM r GROUP BY 1, 2, 3),
d AS (SELECT city_id, recorded_hour, weather_status AS dominant_status FROM (
  SELECT city_id, strftime(recorded_at, '%H:00:00') AS recorded_hour, weather_status,
    row_number() OVER (PARTITION BY city_id, strftime(recorded_at, '%H:00:00')
                       ORDER BY count(*) DESC, {_RANK_SQL}, weather_status) AS rn
  FROM r GROUP BY 1, 2, 3) WHERE rn = 1)
SELECT s.city_id, s.city_name, s.recorded_hour, s.avg_temp, s.avg_wind, d.dominant_status
FROM s JOIN d USING (city_id, recorded_hour)"""


def hourly_avg_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly summary for every town, UTC day and hour of the history."""
    return hourly.hourly_avg_all_days(_readings(_tables(spark, data_dir), with_name=False))


HOURLY_AVG_ALL_DAYS_SQL = f"""WITH r AS (SELECT * FROM {_READINGS_SQL} x),
s AS (SELECT city_id, CAST(recorded_at AS DATE) AS report_date, strftime(recorded_at, '%H:00:00') AS recorded_hour,
  {_avg('temperature_celsius')} AS avg_temp, {_avg('wind_speed_ms')} AS avg_wind FROM r GROUP BY 1, 2, 3),
d AS (SELECT city_id, report_date, recorded_hour, weather_status AS dominant_status FROM (
  SELECT city_id, CAST(recorded_at AS DATE) AS report_date, strftime(recorded_at, '%H:00:00') AS recorded_hour,
    weather_status, row_number() OVER (PARTITION BY city_id, CAST(recorded_at AS DATE), strftime(recorded_at, '%H:00:00')
                                       ORDER BY count(*) DESC, {_RANK_SQL}, weather_status) AS rn
  FROM r GROUP BY 1, 2, 3, 4) WHERE rn = 1)
SELECT s.city_id, s.report_date, s.recorded_hour, s.avg_temp, s.avg_wind, d.dominant_status
FROM s JOIN d USING (city_id, report_date, recorded_hour)"""


def fill_hours(spark: SparkSession, data_dir: str, day: dt.date | str = DEFAULT_DAY) -> DataFrame:
    """Hourly averages of one UTC day expanded to 24 slots per town."""
    hourly_rows = hourly.hourly_weather(_readings(_tables(spark, data_dir)), day)
    return hourly.fill_hours(hourly.hourly_avg(hourly_rows))


FILL_HOURS_SQL = f"""WITH h AS ({HOURLY_AVG_SQL}),
towns AS (SELECT DISTINCT city_id FROM h), slots AS (SELECT CAST(range AS INTEGER) AS recorded_hour FROM range(24))
SELECT t.city_id, s.recorded_hour, h.avg_temp, h.avg_wind, h.dominant_status
FROM towns t CROSS JOIN slots s
LEFT JOIN h ON h.city_id = t.city_id AND CAST(substr(h.recorded_hour, 1, 2) AS INTEGER) = s.recorded_hour"""


def local_time_avg(spark: SparkSession, data_dir: str, day: dt.date | str = DEFAULT_LOCAL_DAY,
                   city_id: int | None = None) -> DataFrame:
    """Exact mean temperature per town and local time of day on one Copenhagen day."""
    return hourly.local_time_avg(_readings(_tables(spark, data_dir)), day, city_id=city_id).select(
        "city_id", "city_name", "local_time", "avg_temp")


LOCAL_TIME_AVG_SQL = f"""SELECT city_id, city_name,
  strftime(timezone('Europe/Copenhagen', timezone('UTC', recorded_at)), '%H:%M:%S') AS local_time,
  {_avg('temperature_celsius')} AS avg_temp
FROM {_READINGS_SQL} r
WHERE CAST(timezone('Europe/Copenhagen', timezone('UTC', recorded_at)) AS DATE) = DATE '2024-10-27'
GROUP BY 1, 2, 3"""


def temperature_profile(spark: SparkSession, data_dir: str, day: dt.date | str = DEFAULT_LOCAL_DAY,
                        city_id: int | None = None) -> DataFrame:
    """The day graph of one town or all: 24 local hours, each the mean of the hour's latest time of day."""
    return hourly.temperature_profile(hourly.local_time_avg(_readings(_tables(spark, data_dir)), day, city_id=city_id))


TEMPERATURE_PROFILE_SQL = f"""WITH l AS ({LOCAL_TIME_AVG_SQL}),
per_hour AS (SELECT city_id, CAST(substr(local_time, 1, 2) AS INTEGER) AS h,
  coalesce(arg_max(avg_temp, local_time), CAST(0 AS DECIMAL(5,2))) AS avg_temp FROM l GROUP BY 1, 2),
towns AS (SELECT DISTINCT city_id FROM l), slots AS (SELECT CAST(range AS INTEGER) AS recorded_hour FROM range(24))
SELECT t.city_id, s.recorded_hour, p.avg_temp, CAST(NULL AS DECIMAL(5,2)) AS avg_wind, CAST(NULL AS VARCHAR) AS dominant_status
FROM towns t CROSS JOIN slots s LEFT JOIN per_hour p ON p.city_id = t.city_id AND p.h = s.recorded_hour"""


def temperature_profile_mean(spark: SparkSession, data_dir: str,
                             day: dt.date | str = DEFAULT_LOCAL_DAY, city_id: int | None = None) -> DataFrame:
    """The day graph of one town or all with the exact mean of each local hour."""
    return hourly.temperature_profile_mean(_readings(_tables(spark, data_dir), with_name=False), day, city_id=city_id)


TEMPERATURE_PROFILE_MEAN_SQL = f"""WITH r AS (SELECT city_id, temperature_celsius,
    timezone('Europe/Copenhagen', timezone('UTC', recorded_at)) AS local_at FROM {_READINGS_SQL} x
  WHERE CAST(timezone('Europe/Copenhagen', timezone('UTC', recorded_at)) AS DATE) = DATE '2024-10-27'),
per_hour AS (SELECT city_id, CAST(hour(local_at) AS INTEGER) AS h,
  coalesce({_avg('temperature_celsius')}, CAST(0 AS DECIMAL(5,2))) AS avg_temp FROM r GROUP BY 1, 2),
towns AS (SELECT DISTINCT city_id FROM r), slots AS (SELECT CAST(range AS INTEGER) AS recorded_hour FROM range(24))
SELECT t.city_id, s.recorded_hour, p.avg_temp, CAST(NULL AS DECIMAL(5,2)) AS avg_wind, CAST(NULL AS VARCHAR) AS dominant_status
FROM towns t CROSS JOIN slots s LEFT JOIN per_hour p ON p.city_id = t.city_id AND p.h = s.recorded_hour"""


# ---------------------------------------------------------------- filters and scalar views

def load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observation fact: distinct links with their readings and the reading date."""
    return observations(_tables(spark, data_dir))


LOAD_OBSERVATIONS_SQL = f"SELECT * FROM {_OBSERVATIONS_SQL} o"


def filter_day(spark: SparkSession, data_dir: str, day: dt.date | str | None = DEFAULT_DAY,
               city_id: int | None = None) -> DataFrame:
    """Observations of one UTC date, optionally one town."""
    return rd.filter_day(observations(_tables(spark, data_dir)), day, city_id)


FILTER_DAY_SQL = f"SELECT * FROM {_OBSERVATIONS_SQL} o WHERE recorded_date = DATE '2024-03-31'"


def filter_month(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 2) -> DataFrame:
    """Observations of one calendar month."""
    return rd.filter_month(observations(_tables(spark, data_dir)), year, month)


FILTER_MONTH_SQL = f"""SELECT * FROM {_OBSERVATIONS_SQL} o
WHERE recorded_at >= TIMESTAMP '2024-02-01' AND recorded_at < TIMESTAMP '2024-03-01'"""


def filter_local_day(spark: SparkSession, data_dir: str, day: dt.date | str = DEFAULT_LOCAL_DAY,
                     city_id: int | None = None) -> DataFrame:
    """Observations of one Copenhagen calendar day, optionally one town."""
    return rd.filter_local_day(observations(_tables(spark, data_dir)), day, city_id=city_id)


FILTER_LOCAL_DAY_SQL = f"""SELECT * FROM {_OBSERVATIONS_SQL} o
WHERE recorded_at >= TIMESTAMP '2024-10-26 22:00:00' AND recorded_at < TIMESTAMP '2024-10-27 23:00:00'"""


def reading_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date, hour, year, month and first of month of every stored reading."""
    wd = _tables(spark, data_dir).weather_data
    cols = time_buckets("recorded_at")
    return wd.select("id", cols["recorded_date"].alias("recorded_date"), cols["hour"].cast("int").alias("hour"),
                     cols["year"].cast("int").alias("year"), cols["month"].cast("int").alias("month"),
                     cols["month_start"].alias("month_start"))


TIME_BUCKETS_SQL = """SELECT id, CAST(recorded_at AS DATE) AS recorded_date, CAST(hour(recorded_at) AS INTEGER) AS hour,
  CAST(year(recorded_at) AS INTEGER) AS year, CAST(month(recorded_at) AS INTEGER) AS month,
  CAST(date_trunc('month', recorded_at) AS DATE) AS month_start FROM weather_data"""


def to_local_time_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored UTC reading times as Copenhagen wall time, with the local date."""
    wd = _tables(spark, data_dir).weather_data
    local = to_local_time("recorded_at")
    return wd.select("id", local.alias("local_at"), F.to_date(local).alias("local_date"))


TO_LOCAL_TIME_SQL = """SELECT id, timezone('Europe/Copenhagen', timezone('UTC', recorded_at)) AS local_at,
  CAST(timezone('Europe/Copenhagen', timezone('UTC', recorded_at)) AS DATE) AS local_date FROM weather_data"""


def wire_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading times in the wire layout and the event-log layout."""
    wd = _tables(spark, data_dir).weather_data
    return wd.select("id", format_wire_time("recorded_at").alias("wire_time"),
                     format_log_time("recorded_at").alias("log_time"))


FORMAT_WIRE_TIME_SQL = """SELECT id, strftime(recorded_at, '%d/%m-%Y-%H:%M') AS wire_time,
  strftime(recorded_at, '%d/%m-%Y-%H:%M:%S') AS log_time FROM weather_data"""


def repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of observations repeated under different ids: same town, time and measures."""
    obs = observations(_tables(spark, data_dir))
    keys = ["city_id", "recorded_at", "temperature_celsius", "wind_speed_ms", "weather_status"]
    # Observations are distinct (id, town) pairs and the town is a key, so rows per group = distinct ids.
    grouped = obs.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"))
    return grouped.filter(F.col("copies") > 1)


REPEATED_READINGS_SQL = f"""SELECT city_id, recorded_at, temperature_celsius, wind_speed_ms, weather_status,
  count(DISTINCT id) AS copies, min(id) AS first_id FROM {_OBSERVATIONS_SQL} o
GROUP BY ALL HAVING count(DISTINCT id) > 1"""


# ---------------------------------------------------------------- stored reports and town views

def weather_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined history: town, country, time and measures of every linked reading, newest first."""
    t = _tables(spark, data_dir)
    return views.weather_view(t.weather, t.weather_data, t.city)


WEATHER_VIEW_SQL = """SELECT c.name AS city, c.country, d.recorded_at, d.temperature_celsius, d.wind_speed_ms,
  d.weather_status FROM weather w JOIN weather_data d ON d.id = w.weather_data_id JOIN city c ON c.id = w.city_id"""


def _daily_report(t: Tables) -> DataFrame:
    return t.daily_report.dropDuplicates(["city_id", "report_date"])


def daily_reports(spark: SparkSession, data_dir: str, day: dt.date | str | None = None) -> DataFrame:
    """Stored daily rows with town names for one date or all dates."""
    t = _tables(spark, data_dir)
    return views.daily_reports(_daily_report(t), t.city, day)


DAILY_REPORTS_SQL = """SELECT DISTINCT r.report_date, r.city_id, c.name AS city_name, r.min_temp, r.max_temp, r.avg_temp
FROM daily_report r JOIN city c ON c.id = r.city_id"""


def daily_reports_for_month(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 3) -> DataFrame:
    """Stored daily rows of one month with the town name."""
    t = _tables(spark, data_dir)
    return views.daily_reports_for_month(_daily_report(t), t.city, year, month)


DAILY_REPORTS_FOR_MONTH_SQL = """SELECT DISTINCT r.report_date, r.city_id, c.name AS city, r.min_temp, r.max_temp,
  r.avg_temp FROM daily_report r JOIN city c ON c.id = r.city_id
WHERE r.report_date >= DATE '2024-03-01' AND r.report_date < DATE '2024-04-01'"""


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily rows with their place in the reports list."""
    t = _tables(spark, data_dir)
    return views.order_report(views.daily_reports(_daily_report(t), t.city))


ORDER_REPORT_SQL = """SELECT row_number() OVER (ORDER BY report_date DESC, city_name, city_id) AS position,
  * FROM (SELECT DISTINCT r.report_date, r.city_id, c.name AS city_name, r.min_temp, r.max_temp, r.avg_temp
  FROM daily_report r JOIN city c ON c.id = r.city_id)"""


def monthly_report(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 9) -> DataFrame:
    """One month's status means with the month's extremes and town names."""
    t = _tables(spark, data_dir)
    return views.monthly_report(t.monthly_avg_by_status.dropDuplicates(["report_month", "weather_status"]),
                                t.monthly_extremes, t.city, year, month)


_MONTHLY_REPORT_ALL_SQL = """SELECT DISTINCT a.report_month, a.weather_status, a.avg_temp, c1.name AS min_city,
  e.min_temp, e.min_recorded_at, c2.name AS max_city, e.max_temp, e.max_recorded_at
FROM monthly_avg_by_status a LEFT JOIN monthly_extremes e ON e.report_month = a.report_month
LEFT JOIN city c1 ON c1.id = e.min_city_id LEFT JOIN city c2 ON c2.id = e.max_city_id"""

MONTHLY_REPORT_SQL = f"SELECT * FROM ({_MONTHLY_REPORT_ALL_SQL}) WHERE report_month = DATE '2024-09-01'"


def status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest temperature of each stored month across its report rows."""
    t = _tables(spark, data_dir)
    rows = views.monthly_report(t.monthly_avg_by_status.dropDuplicates(["report_month", "weather_status"]),
                                t.monthly_extremes, t.city)
    return rp.status_board(rows)


STATUS_BOARD_SQL = f"""SELECT report_month, min(min_temp) AS lowest_temp, max(max_temp) AS highest_temp
FROM ({_MONTHLY_REPORT_ALL_SQL}) GROUP BY 1"""


def latest_weather(spark: SparkSession, data_dir: str, city_id: int | None = None) -> DataFrame:
    """The newest stored reading of one town, or of every town id that has linked readings."""
    t = _tables(spark, data_dir)
    links = t.weather if city_id is None else t.weather.where(F.col("city_id") == int(city_id))
    return views.latest_weather(links, t.weather_data)


LATEST_WEATHER_SQL = """SELECT city_id, id, recorded_at, temperature_celsius, wind_speed_ms, weather_status FROM (
  SELECT w.city_id, d.*, row_number() OVER (PARTITION BY w.city_id ORDER BY d.recorded_at DESC, d.id DESC) AS rn
  FROM weather w JOIN weather_data d ON d.id = w.weather_data_id) WHERE rn = 1"""


def format_latest(spark: SparkSession, data_dir: str, city_id: int | None = None) -> DataFrame:
    """Map-card labels for the latest reading of one town or each."""
    return views.format_latest(latest_weather(spark, data_dir, city_id))


FORMAT_LATEST_SQL = f"""WITH l AS ({LATEST_WEATHER_SQL})
SELECT city_id,
  coalesce(strftime(timezone('Europe/Copenhagen', timezone('UTC', recorded_at)), '%H:%M %d/%m-%Y'), 'N/A') AS updated_label,
  coalesce(regexp_replace(regexp_replace(CAST(temperature_celsius AS VARCHAR), '(\\.[0-9]*?)0+$', '\\1'), '\\.$', ''),
           'N/A') AS temperature_label,
  coalesce(regexp_replace(regexp_replace(CAST(wind_speed_ms AS VARCHAR), '(\\.[0-9]*?)0+$', '\\1'), '\\.$', '')
           || ' m/s', 'N/A') AS wind_label,
  coalesce(weather_status, 'N/A') AS status_label FROM l"""


def list_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered town with coordinates and id."""
    return views.list_cities(_tables(spark, data_dir).city)


LIST_CITIES_SQL = "SELECT name, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon, id FROM city"


def map_snapshot(spark: SparkSession, data_dir: str, day: dt.date | str = dt.date(2024, 10, 31),
                 city_id: int | None = None) -> DataFrame:
    """What the map shows of one town or all: position, latest reading and the 24 hours of a local day."""
    towns = list_cities(spark, data_dir).select(F.col("id").alias("city_id"), "name", "lat", "lon")
    if city_id is not None:
        towns = towns.where(F.col("city_id") == int(city_id))
    return views.map_snapshot(towns, latest_weather(spark, data_dir, city_id), temperature_profile(spark, data_dir, day, city_id))


MAP_SNAPSHOT_SQL = f"""WITH l AS ({LATEST_WEATHER_SQL}),
g AS (SELECT city_id, list(avg_temp ORDER BY recorded_hour) AS hourly_temp
  FROM ({TEMPERATURE_PROFILE_SQL.replace('2024-10-27', '2024-10-31')}) GROUP BY 1)
SELECT c.id AS city_id, c.name, CAST(c.latitude AS DOUBLE) AS lat, CAST(c.longitude AS DOUBLE) AS lon, l.id AS reading_id,
  l.recorded_at, l.temperature_celsius, l.wind_speed_ms, l.weather_status,
  coalesce(g.hourly_temp, (SELECT list(CAST(NULL AS DECIMAL(5,2))) FROM range(24))) AS hourly_temp
FROM city c LEFT JOIN l ON l.city_id = c.id LEFT JOIN g ON g.city_id = c.id"""


# ---------------------------------------------------------------- doubtful readings

def suspect_temperatures(spark: SparkSession, data_dir: str, radius_km: float = 50, min_others: int = 3,
                         max_difference: float = 10) -> DataFrame:
    """Stored temperatures more than ``max_difference`` degrees off the median of nearby towns on the same date."""
    t = _tables(spark, data_dir)
    return neighbours.suspect_temperatures(observations(t), t.city, radius_km, min_others, max_difference)


SUSPECT_TEMPERATURES_SQL = f"""
WITH near AS (
  SELECT a.id AS city_id, b.id AS near_id FROM city a JOIN city b ON a.id <> b.id
  WHERE 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 50),
known AS (SELECT * FROM {_OBSERVATIONS_SQL} WHERE temperature_celsius IS NOT NULL),
typical AS (
  SELECT n.city_id, k.recorded_date, count(*) AS others,
    CAST((CAST(quantile_disc(CAST(temperature_celsius * 100 AS INT), 0.5) AS BIGINT)
      - quantile_disc(-CAST(temperature_celsius * 100 AS INT), 0.5)) / 200.0 AS DECIMAL(6,3)) AS typical_temp
  FROM near n JOIN known k ON k.city_id = n.near_id GROUP BY ALL)
SELECT k.id, k.city_id, k.recorded_at, k.temperature_celsius, t.typical_temp, t.others
FROM known k JOIN typical t ON t.city_id = k.city_id AND t.recorded_date = k.recorded_date
WHERE t.others >= 3 AND abs(k.temperature_celsius - t.typical_temp) > 10"""
