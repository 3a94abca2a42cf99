"""The town list: town names and coordinates as read from a Latin-1 CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vejrlake.schemas import LOCATIONS
from vejrlake.sources.tables import conform

# A plain decimal number with a dot, optionally signed, surrounding white space allowed.
_PLAIN_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


NEEDED = ("city", "lat", "lng")


def read_locations_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Read the town list CSV by header name, every column as text.

    The columns may stand in any order, with others between them; values may
    be quoted and then hold commas, doubled quotes and line breaks. A file
    without one of the needed columns is an error.
    """
    raw = (spark.read.option("header", "true").option("encoding", encoding).option("multiLine", "true").option("escape", '"')
           .option("enforceSchema", "false").csv(path))
    missing = [c for c in NEEDED if c not in raw.columns]
    if missing:
        raise ValueError(f"the town list {path} has no column {', '.join(missing)}")
    return conform(raw, LOCATIONS)


def import_town_csv(spark: SparkSession, path: str) -> DataFrame:
    """Town names with numeric coordinates from a town list file."""
    return parse_locations(read_locations_csv(spark, path))


def parse_locations(raw: DataFrame) -> DataFrame:
    """Keep ``city`` exactly and ``lat``, ``lng`` as doubles; drop other columns.

    Rows whose coordinates are blank or not plain dotted decimals (a decimal
    comma, for example) are dropped. Repeated rows stay repeated.
    """
    lat_ok = F.col("lat").rlike(_PLAIN_NUMBER)
    lng_ok = F.col("lng").rlike(_PLAIN_NUMBER)
    return (raw.filter(lat_ok & lng_ok)
            .select(F.col("city"),
                    F.trim(F.col("lat")).cast("double").alias("lat"),
                    F.trim(F.col("lng")).cast("double").alias("lng")))
