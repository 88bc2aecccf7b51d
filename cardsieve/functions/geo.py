"""Geospatial distance and coordinate helpers."""

from math import asin, cos, radians, sin, sqrt

# Mean radius of the Earth.
EARTH_RADIUS_KM = 6371.0088


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return the great-circle distance between two points given in degrees, or null if any coordinate is null."""
    haversine = (
        f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)"
    )
    distance = f"{2 * EARTH_RADIUS_KM}D * asin(sqrt(least(abs({haversine}), 1)))"
    return f"if({lat1} + {lon1} + {lat2} + {lon2} IS NULL, NULL, {distance})"


def distance_between(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Compute ``distance_km`` in pure Python, for tracking a card's location across transactions."""
    lat1, lat2 = radians(lat1), radians(lat2)
    lon_term = cos(lat1) * cos(lat2) * sin((radians(lon2) - radians(lon1)) / 2) ** 2
    haversine = sin((lat2 - lat1) / 2) ** 2 + lon_term
    return 2 * EARTH_RADIUS_KM * asin(sqrt(min(abs(haversine), 1.0)))


def unit_vector(lat: str, lon: str) -> dict[str, str]:
    """Convert coordinates to a Cartesian unit vector, avoiding edge cases at the poles and the antimeridian."""
    return {
        "x": f"cos(radians({lat})) * cos(radians({lon}))",
        "y": f"cos(radians({lat})) * sin(radians({lon}))",
        "z": f"sin(radians({lat}))",
    }
