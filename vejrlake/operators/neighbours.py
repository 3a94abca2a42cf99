"""Readings compared with those of nearby towns."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vejrlake.operators.joins import small_side

EARTH_RADIUS_KM = 6371.0


def _distance_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in kilometres (haversine)."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lng1, lng2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearby_towns(city: DataFrame, radius_km: float) -> DataFrame:
    """``city_id, near_id`` for every two different towns at most ``radius_km`` apart.

    Towns are placed in cubes with edges of ``radius_km`` by their position in
    space, so towns that close lie in the same or a touching cube and meet by
    an equality join, at the poles and the date line too. A town with a null
    coordinate has no neighbours.
    """
    lat, lng = F.radians("lat"), F.radians("lng")
    axes = (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    cube = [F.floor(a * F.lit(EARTH_RADIUS_KM / radius_km)) for a in axes]
    placed = (city.select("id", F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lng"))
              .where("lat IS NOT NULL AND lng IS NOT NULL"))
    own = placed.select(F.col("id").alias("city_id"), "lat", "lng", F.struct(*[c.alias(n) for c, n in zip(cube, "xyz")]).alias("cube"))
    around = F.array(*[F.struct(*[(c + d).alias(n) for c, d, n in zip(cube, step, "xyz")]) for step in product((-1, 0, 1), repeat=3)])
    near = placed.select(F.col("id").alias("near_id"), F.col("lat").alias("near_lat"), F.col("lng").alias("near_lng"), F.explode(around).alias("cube"))
    close = _distance_km(F.col("lat"), F.col("lng"), F.col("near_lat"), F.col("near_lng")) <= radius_km
    return own.join(near, "cube").where((F.col("city_id") != F.col("near_id")) & close).select("city_id", "near_id")


def suspect_temperatures(observations: DataFrame, city: DataFrame, radius_km: float = 50, min_others: int = 3,
                         max_difference: float = 10) -> DataFrame:
    """Readings whose temperature is far from what nearby towns had on the same UTC date.

    ``others`` counts the temperatures of all towns within ``radius_km`` on the
    reading's date, and ``typical_temp`` is their exact median. A reading is
    suspect if there are at least ``min_others`` and it lies more than
    ``max_difference`` degrees off. A town's day travels to its neighbours as
    counts per temperature, not reading by reading.
    """
    known = observations.where("temperature_celsius IS NOT NULL")
    counts = known.groupBy(F.col("city_id").alias("near_id"), "recorded_date", "temperature_celsius").agg(F.count("*").alias("n"))
    typical = (counts.join(small_side(nearby_towns(city, radius_km)), "near_id")
               .groupBy("city_id", "recorded_date")
               .agg(F.sum("n").alias("others"), F.expr("percentile(temperature_celsius, 0.5, n)").cast("decimal(6,3)").alias("typical_temp"))
               .where(F.col("others") >= min_others))
    return (known.join(typical, ["city_id", "recorded_date"])
            .where(F.abs(F.col("temperature_celsius") - F.col("typical_temp")) > max_difference)
            .select("id", "city_id", "recorded_at", "temperature_celsius", "typical_temp", "others"))
