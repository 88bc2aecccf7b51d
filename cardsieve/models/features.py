"""Point-in-time transaction features from card history. They use neither the status label nor future rows."""

from pyspark.sql import DataFrame

from cardsieve.analytics.card_history import build_card_timeline
from cardsieve.functions.geo import EARTH_RADIUS_KM, distance_km, unit_vector
from cardsieve.functions.times import DAY, HOUR
from cardsieve.operators.places import geocode
from cardsieve.operators.timeline import ROWS_BEFORE_CURRENT

LOG_AMOUNT = "log1p(abs(amount))"


def log_distance_from(x: str, y: str, z: str) -> str:
    """Return a SQL expression for ln(1 + km) from a row's location to a centroid, null if either is missing.

    The centroid is the direction of ``(x, y, z)``, a sum of unit vectors.
    """
    cosine = f"try_divide(x * {x} + y * {y} + z * {z}, sqrt({x} * {x} + {y} * {y} + {z} * {z}))"
    return f"log1p({EARTH_RADIUS_KM}D * sqrt(abs(2 - 2 * {cosine})))"


def with_card_history_features(ledger: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Add each row's log amount (``level``), location and hour, plus aggregates over the card's prior transactions."""
    components = unit_vector("lat", "lon")
    timeline = (
        build_card_timeline(
            geocode(ledger, postcodes), "status", "pos_id", "lat", "lon"
        )
        .select(
            "*",
            f"{LOG_AMOUNT} AS level",
            *(f"{expr} AS {axis}" for axis, expr in components.items()),
        )
        .running(
            ROWS_BEFORE_CURRENT,
            past_rows=("sum", "1"),
            past_levels=("sum", "level"),
            past_squares=("sum", "level * level"),
            previous=("max", "struct(second, amount, level, pos_id, lat, lon)"),
            **{f"past_{axis}": ("sum", axis) for axis in components},
        )
    )
    return timeline.result().selectExpr(
        "*",
        f"pmod(second, {DAY}) / {HOUR} AS hour",
        "second - previous.second AS idle_seconds",
        f"{distance_km('previous.lat', 'previous.lon', 'lat', 'lon')} AS step_km",
    )
