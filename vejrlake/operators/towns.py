"""Town registration: exact-name lookup and dense ids for towns first seen in messages.

Names match exactly: case, spaces and Unicode form all count. Known names are
filtered out with a (size-checked) broadcast anti join before anything is
shuffled, so only messages with unseen names reach the grouping by name.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vejrlake.operators.joins import dense_numbering, small_side
from vejrlake.schemas import COORD, DEFAULT_COUNTRY


def max_town_id(city: DataFrame) -> int:
    """The largest stored town id (0 for an empty table); a single number reaches the driver."""
    row = city.agg(F.max("id").alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def unseen_names(accepted: DataFrame, city: DataFrame) -> DataFrame:
    """Distinct accepted town names without an exactly equal stored name.

    Columns: ``name, first_message_id`` and the coordinates of that first
    message. ``min_by`` is a partial aggregate, so a name carried by many
    messages is reduced map-side.
    """
    known = small_side(city.select(F.col("name").alias("city")).filter(F.col("city").isNotNull()))
    fresh = accepted.join(known, "city", "left_anti")
    return (fresh.groupBy(F.col("city").alias("name"))
            .agg(F.min("message_id").alias("first_message_id"),
                 F.min_by(F.struct("latitude", "longitude"), "message_id").alias("_first")))


def assign_ids(accepted: DataFrame, city: DataFrame, start: int | None = None) -> DataFrame:
    """New surrogate ids for unseen names, in order of their first message, after the largest id.

    Columns: ``name, first_message_id, id, latitude, longitude``.
    """
    base = max_town_id(city) if start is None else int(start)
    names = unseen_names(accepted, city)
    numbered = dense_numbering(names, ["first_message_id"], start=base, name="id")
    return numbered.select("name", "first_message_id", "id",
                           F.col("_first.latitude").alias("latitude"),
                           F.col("_first.longitude").alias("longitude"))


def new_town_rows(assigned: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Town-table rows for newly assigned names; first coordinates win, rounded to 6 places."""
    return assigned.select(
        "id", "name", F.lit(country).alias("country"),
        F.col("latitude").cast("decimal(38,10)").cast(COORD).alias("latitude"),
        F.col("longitude").cast("decimal(38,10)").cast(COORD).alias("longitude"))


def attach_city_ids(rows: DataFrame, city: DataFrame, name_col: str = "city") -> DataFrame:
    """Add ``city_id`` by exact name; rows with unknown names are dropped, repeats kept."""
    towns = small_side(city.select(F.col("name").alias(name_col), F.col("id").alias("city_id"))
                       .filter(F.col(name_col).isNotNull()))
    return rows.join(towns, name_col, "inner")


def plain_name(name: str) -> str:
    """A name without outer white space, case and differences of Unicode form; o with a stroke laid over it is ø."""
    letters = unicodedata.normalize("NFD", name.strip()).lower()
    return unicodedata.normalize("NFD", letters.replace("o\u0338", "ø"))


def _plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name, na_action="ignore")


def variant_groups(city: DataFrame) -> DataFrame:
    """Towns whose name is like that of one with a lower id: ``city_id, name, kept_city_id``, the lowest id of the group."""
    named = city.where("name IS NOT NULL").select(F.col("id").alias("city_id"), "name", F.pandas_udf(_plain_names, "string")("name").alias("_plain"))
    kept = named.groupBy("_plain").agg(F.min("city_id").alias("kept_city_id"))
    return named.join(kept, "_plain").where("city_id > kept_city_id").select("city_id", "name", "kept_city_id")


def name_variants(names: DataFrame, city: DataFrame) -> DataFrame:
    """Pairs of a received name and a registered one that are alike but not equal.

    ``names`` holds each distinct ``message_city`` once, with its number of
    ``messages``; only these few rows pass through Python.
    """
    plain = F.pandas_udf(_plain_names, "string")
    towns = city.select(F.col("id").alias("city_id"), F.col("name").alias("city_name"), plain("name").alias("_plain"))
    return (names.withColumn("_plain", plain("message_city")).join(small_side(towns), "_plain")
            .where("message_city <> city_name").select("message_city", "city_id", "city_name", "messages"))
