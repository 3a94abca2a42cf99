"""The report lookups as SQL table functions.

``register_sql_functions`` registers the stored tables as temporary views and
defines five temporary SQL table functions over them, so analysts can write
``SELECT * FROM get_daily_reports(DATE'2024-03-31')`` or
``SELECT * FROM get_hourly_weather_avg(day => DATE'2024-03-31', town => 7)``.
A null or omitted optional argument means "no filter"; Catalyst folds it away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vejrlake.schemas import STATUSES
from vejrlake.sources.tables import Tables

VIEWS = ("weather", "weather_data", "city", "daily_report", "monthly_avg_by_status", "monthly_extremes")

FUNCTIONS = ("get_weather_data", "get_daily_reports", "get_monthly_report", "get_hourly_weather",
             "get_hourly_weather_avg")


def _exact_mean_sql(s: str, n: str) -> str:
    """Exact mean from a cents sum and a count, rounded once half away from zero (see functions.aggregate)."""
    return (f"CASE WHEN {n} = 0 THEN NULL ELSE cast(cast((CASE WHEN {s} < 0 THEN -1 ELSE 1 END) * "
            f"((2 * abs({s}) + {n}) div (2 * {n})) AS decimal(20,0)) / 100 AS decimal(5,2)) END")


_RANK = "CASE WHEN weather_status IS NULL THEN 9 ELSE coalesce(nullif(array_position(array({}), " \
        "weather_status), 0), 8) END".format(", ".join(f"'{s}'" for s in STATUSES))

_DDL = {
    "get_weather_data": """
CREATE OR REPLACE TEMPORARY FUNCTION get_weather_data()
RETURNS TABLE (city STRING, country STRING, recorded_at TIMESTAMP_NTZ, temperature_celsius DECIMAL(5,2),
               wind_speed_ms DECIMAL(5,2), weather_status STRING)
RETURN SELECT c.name, c.country, d.recorded_at, d.temperature_celsius, d.wind_speed_ms, d.weather_status
  FROM weather w JOIN weather_data d ON d.id = w.weather_data_id JOIN city c ON c.id = w.city_id
  ORDER BY d.recorded_at DESC""",
    "get_daily_reports": """
CREATE OR REPLACE TEMPORARY FUNCTION get_daily_reports(day DATE DEFAULT NULL)
RETURNS TABLE (report_date DATE, city_id BIGINT, city_name STRING, min_temp DECIMAL(5,2),
               max_temp DECIMAL(5,2), avg_temp DECIMAL(5,2))
RETURN SELECT r.report_date, r.city_id, c.name, r.min_temp, r.max_temp, r.avg_temp
  FROM daily_report r JOIN city c ON c.id = r.city_id
  WHERE day IS NULL OR r.report_date = day
  ORDER BY r.report_date DESC, c.name""",
    "get_monthly_report": """
CREATE OR REPLACE TEMPORARY FUNCTION get_monthly_report(year INT, month INT)
RETURNS TABLE (report_month DATE, weather_status STRING, avg_temp DECIMAL(5,2), min_city STRING,
               min_temp DECIMAL(5,2), min_recorded_at TIMESTAMP_NTZ, max_city STRING, max_temp DECIMAL(5,2),
               max_recorded_at TIMESTAMP_NTZ)
RETURN SELECT a.report_month, a.weather_status, a.avg_temp, c1.name, e.min_temp, e.min_recorded_at,
              c2.name, e.max_temp, e.max_recorded_at
  FROM monthly_avg_by_status a
  LEFT JOIN monthly_extremes e ON e.report_month = a.report_month
  LEFT JOIN city c1 ON c1.id = e.min_city_id
  LEFT JOIN city c2 ON c2.id = e.max_city_id
  WHERE a.report_month = make_date(year, month, 1)
  ORDER BY a.weather_status""",
    "get_hourly_weather": """
CREATE OR REPLACE TEMPORARY FUNCTION get_hourly_weather(day DATE, town BIGINT DEFAULT NULL)
RETURNS TABLE (city_id BIGINT, city_name STRING, recorded_hour STRING, temperature_celsius DECIMAL(5,2),
               wind_speed_ms DECIMAL(5,2), weather_status STRING)
RETURN SELECT w.city_id, c.name, date_format(d.recorded_at, 'HH:00:00'), d.temperature_celsius,
              d.wind_speed_ms, d.weather_status
  FROM weather w JOIN weather_data d ON d.id = w.weather_data_id JOIN city c ON c.id = w.city_id
  WHERE d.recorded_at >= cast(day AS TIMESTAMP_NTZ) AND d.recorded_at < cast(date_add(day, 1) AS TIMESTAMP_NTZ)
    AND (town IS NULL OR w.city_id = town)
  ORDER BY c.name, 3""",
    "get_hourly_weather_avg": f"""
CREATE OR REPLACE TEMPORARY FUNCTION get_hourly_weather_avg(day DATE, town BIGINT DEFAULT NULL)
RETURNS TABLE (city_id BIGINT, city_name STRING, recorded_hour STRING, avg_temp DECIMAL(5,2),
               avg_wind DECIMAL(5,2), dominant_status STRING)
RETURN SELECT city_id, city_name, recorded_hour,
              {_exact_mean_sql('sum(st)', 'sum(nt)')}, {_exact_mean_sql('sum(sw)', 'sum(nw)')},
              min_by(weather_status, struct(-n, status_rank, weather_status))
  FROM (SELECT city_id, city_name, recorded_hour, weather_status, status_rank,
               sum(cast(temperature_celsius * 100 AS bigint)) AS st, count(temperature_celsius) AS nt,
               sum(cast(wind_speed_ms * 100 AS bigint)) AS sw, count(wind_speed_ms) AS nw, count(*) AS n
          FROM (SELECT w.city_id, c.name AS city_name, date_format(d.recorded_at, 'HH:00:00') AS recorded_hour,
                       d.temperature_celsius, d.wind_speed_ms, d.weather_status, {_RANK} AS status_rank
                  FROM weather w JOIN weather_data d ON d.id = w.weather_data_id JOIN city c ON c.id = w.city_id
                 WHERE d.recorded_at >= cast(day AS TIMESTAMP_NTZ)
                   AND d.recorded_at < cast(date_add(day, 1) AS TIMESTAMP_NTZ)
                   AND (town IS NULL OR w.city_id = town)) r
         GROUP BY city_id, city_name, recorded_hour, weather_status, status_rank) g
 GROUP BY city_id, city_name, recorded_hour
 ORDER BY city_name, recorded_hour""",
}


def register_sql_functions(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the stored tables as temporary views and the five lookups as SQL table functions."""
    t = Tables(spark, data_dir)
    for name in VIEWS:
        getattr(t, name).createOrReplaceTempView(name)
    for name in FUNCTIONS:
        spark.sql(_DDL[name])
    return list(FUNCTIONS)


_CALLS = {
    "get_weather_data": "SELECT * FROM get_weather_data()",
    "get_daily_reports": "SELECT * FROM get_daily_reports()",
    "get_monthly_report": "SELECT * FROM get_monthly_report(2024, 9)",
    "get_hourly_weather": "SELECT * FROM get_hourly_weather(DATE'2024-03-31')",
    "get_hourly_weather_avg": "SELECT * FROM get_hourly_weather_avg(day => DATE'2024-03-31')",
}


def sql_function_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the functions and report, per function, how many rows a typical call returns."""
    register_sql_functions(spark, data_dir)
    out = None
    for name in FUNCTIONS:
        counted = spark.sql(_CALLS[name]).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("function_name"), "rows")
        out = counted if out is None else out.unionByName(counted)
    return out
