"""Postcode geocoding."""

from pyspark.sql import DataFrame

from cardsieve.functions.numbers import is_finite
from cardsieve.operators.relational import attach, join_dimension_to_stream


def filter_geocoded(postcodes: DataFrame) -> DataFrame:
    """Return the postcodes with a finite latitude and longitude."""
    return postcodes.where(f"{is_finite('lat')} AND {is_finite('lon')}")


def geocode(df: DataFrame, postcodes: DataFrame, prefix: str = "") -> DataFrame:
    """Add ``<prefix>lat`` and ``<prefix>lon`` for ``<prefix>postcode``; null if the postcode has no coordinates."""
    coords = filter_geocoded(postcodes).selectExpr(
        *(f"{name} AS {prefix}{name}" for name in ("postcode", "lat", "lon"))
    )
    return attach(df, coords, f"{prefix}postcode")


def geocode_stream(messages: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Add coordinates like ``geocode`` to a message stream, which may be heavily skewed toward one postcode."""
    return join_dimension_to_stream(
        messages,
        filter_geocoded(postcodes).select("postcode", "lat", "lon"),
        "postcode",
        unique="seq",
    )
