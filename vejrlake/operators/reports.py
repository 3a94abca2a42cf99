"""Daily and monthly temperature reports over readings.

All aggregates are single ``groupBy`` passes whose parts (min, max, cents sum,
count, struct minimum) combine map-side, so a town holding a large share of
the readings is reduced before the shuffle instead of landing in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vejrlake.functions.aggregate import cents_sum, exact_avg, exact_mean
from vejrlake.functions.timefmt import midnight, to_local_time
from vejrlake.operators.readings import filter_day
from vejrlake.schemas import LOCAL_TZ, STATUSES, TEMP


def _temperature_stats() -> list[Column]:
    return [F.min("temperature_celsius").alias("min_temp"),
            F.max("temperature_celsius").alias("max_temp"),
            exact_avg("temperature_celsius").alias("avg_temp")]


def daily_stats(readings: DataFrame, day: dt.date | str | None = None) -> DataFrame:
    """Min, max and exact mean temperature per town and UTC date.

    Nulls are ignored; a town-day with readings but no temperature has three
    nulls. Columns: ``city_id, report_date, min_temp, max_temp, avg_temp``.
    """
    rows = filter_day(readings, day) if day is not None else readings
    return (rows.groupBy("city_id", F.to_date("recorded_at").alias("report_date"))
            .agg(*_temperature_stats()))


def local_daily_stats(readings: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Daily min, max and exact mean per town by local calendar day in ``tz``."""
    return (readings.groupBy("city_id", F.to_date(to_local_time("recorded_at", tz)).alias("report_date"))
            .agg(*_temperature_stats()))


def monthly_avg_by_status(readings: DataFrame, year: int | None = None, month: int | None = None) -> DataFrame:
    """Exact mean temperature per calendar month and status over all towns.

    Null statuses and groups without any temperature are left out. Columns:
    ``report_month, weather_status, avg_temp``.
    """
    if (year is None) != (month is None):
        raise ValueError("give both a year and a month, or neither")
    rows = readings.filter(F.col("weather_status").isNotNull())
    if year is not None and month is not None:
        from vejrlake.operators.readings import filter_month
        rows = filter_month(rows, year, month)
    out = (rows.groupBy(F.trunc(F.to_date("recorded_at"), "month").alias("report_month"), "weather_status")
           .agg(exact_avg("temperature_celsius").alias("avg_temp")))
    return out.filter(F.col("avg_temp").isNotNull())


def month_extremes(daily: DataFrame) -> DataFrame:
    """Coldest and warmest town-day of each month from daily rows.

    The lowest daily minimum and highest daily maximum of the month, each with
    its town and the midnight starting that day. Ties go to the earliest date,
    then the lowest town id. Months whose daily values are all null are left out.
    """
    rows = daily.filter(F.col("min_temp").isNotNull() & F.col("max_temp").isNotNull())
    coldest = F.min(F.struct(F.col("min_temp").alias("t"), F.col("report_date").alias("d"),
                             F.col("city_id").alias("c")))
    warmest = F.min(F.struct((-F.col("max_temp")).alias("t"), F.col("report_date").alias("d"),
                             F.col("city_id").alias("c")))
    agg = (rows.groupBy(F.trunc("report_date", "month").alias("report_month"))
           .agg(coldest.alias("lo"), warmest.alias("hi")))
    return agg.select(
        "report_month",
        F.col("lo.c").alias("min_city_id"),
        F.col("lo.t").cast(TEMP).alias("min_temp"),
        midnight(F.col("lo.d")).alias("min_recorded_at"),
        F.col("hi.c").alias("max_city_id"),
        (-F.col("hi.t")).cast(TEMP).alias("max_temp"),
        midnight(F.col("hi.d")).alias("max_recorded_at"),
    )


def status_rank(status: Column | str = "weather_status") -> Column:
    """Tie-break rank of a status: declared order first, other text next, null last."""
    s = F.col(status) if isinstance(status, str) else status
    pos = F.array_position(F.array(*[F.lit(x) for x in STATUSES]), s)
    return F.when(s.isNull(), F.lit(len(STATUSES) + 2)).when(pos == 0, F.lit(len(STATUSES) + 1)).otherwise(pos)


def summarise_groups(readings: DataFrame, keys: list[str | Column], with_wind: bool = True,
                     with_status: bool = True) -> DataFrame:
    """Exact mean temperature (and wind) and dominant status per group, in two short steps.

    Step one groups by the keys and the status, keeping cents sums and counts;
    step two merges the status rows of each group, adding the sums and picking
    the most frequent status (ties by declared order, null last, so null wins
    only with a strictly larger count). Both steps combine map-side.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    first = readings.groupBy(*key_cols, F.col("weather_status")).agg(
        cents_sum("temperature_celsius").alias("_st"), F.count("temperature_celsius").alias("_nt"),
        cents_sum("wind_speed_ms").alias("_sw"), F.count("wind_speed_ms").alias("_nw"),
        F.count(F.lit(1)).alias("_n"))
    names = [c for c in first.columns if c not in ("weather_status", "_st", "_nt", "_sw", "_nw", "_n")]
    second = first.groupBy(*names).agg(
        F.sum("_st").alias("_st"), F.sum("_nt").alias("_nt"),
        F.sum("_sw").alias("_sw"), F.sum("_nw").alias("_nw"),
        F.min_by("weather_status", F.struct(-F.col("_n"), status_rank(), F.col("weather_status")))
        .alias("dominant_status"))
    out = second.withColumn("avg_temp", exact_mean("_st", "_nt"))
    if with_wind:
        out = out.withColumn("avg_wind", exact_mean("_sw", "_nw"))
    out = out.drop("_st", "_nt", "_sw", "_nw")
    if not with_status:
        out = out.drop("dominant_status")
    return out


def dominant_status(readings: DataFrame) -> DataFrame:
    """Most frequent status per town and UTC date, null counting as a status."""
    counts = readings.groupBy("city_id", F.to_date("recorded_at").alias("report_date"), "weather_status").count()
    return (counts.groupBy("city_id", "report_date")
            .agg(F.min_by("weather_status", F.struct(-F.col("count"), status_rank(), F.col("weather_status")))
                 .alias("dominant_status")))


def status_board(monthly_report_rows: DataFrame) -> DataFrame:
    """Lowest and highest temperature of each month across its report rows (nulls, not sentinels)."""
    return (monthly_report_rows.groupBy("report_month")
            .agg(F.min("min_temp").alias("lowest_temp"), F.max("max_temp").alias("highest_temp")))


def hours_covered(readings: DataFrame) -> DataFrame:
    """UTC hours with at least one reading per town-day, and the empty ones.

    The hours of a group are folded into a 24-bit mask with ``bit_or`` (a
    fixed-size partial aggregate) and counted with ``bit_count``.
    """
    mask = F.bit_or(F.expr("shiftleft(1, hour(recorded_at))"))
    out = (readings.groupBy("city_id", F.to_date("recorded_at").alias("report_date"))
           .agg(F.bit_count(mask).cast("int").alias("hours_present")))
    return out.withColumn("hours_missing", (F.lit(24) - F.col("hours_present")).cast("int"))
