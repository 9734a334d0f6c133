"""Dimension table lookups.

The joins have no broadcast hints: Spark broadcasts small dimensions and falls back to a shuffle join for large ones.
Callers pre-aggregate so that a hot user or city key does not skew the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"
UNKNOWN_AGE_BAND = -1


def with_area(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Add the ``area`` of each row's ``city_id``."""
    return df.join(cities.select("city_id", "area"), "city_id", "left").fillna(
        {"area": UNKNOWN}
    )


def with_demographics(df: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``gender`` and the ten-year ``age_band``. A string ``user_id`` only matches in canonical decimal form."""
    age = F.col("age")
    demographics = users.select(
        F.col("user_id").cast(df.schema["user_id"].dataType),
        F.nullif(F.lower("gender"), F.lit("")).alias("gender"),
        F.when(age.between(10, 99), age - age % 10).alias("age_band"),
    )
    return df.join(demographics, "user_id", "left").fillna(
        {"gender": UNKNOWN, "age_band": UNKNOWN_AGE_BAND}
    )
