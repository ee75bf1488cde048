"""Geospatial expressions using a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinicatlas.functions.text import strip

EARTH_RADIUS_MILES = 3958.8
AXES = ("x", "y", "z")


def parse_decimal(text: Column | str, signed: bool = True) -> Column:
    """Parse a plain decimal as a double; values such as ``NaN``, ``1e3``, ``3,2`` and ``3 mi`` become null."""
    sign = "-?" if signed else ""
    return F.regexp_substr(strip(text), F.lit(rf"^{sign}[0-9]+(\.[0-9]+)?\z")).cast(
        "double"
    )


def coordinates_in_range(lat: str, lng: str) -> Column:
    return F.expr(f"abs({lat}) <= 90 AND abs({lng}) <= 180")


def has_valid_coordinates(lat: str, lng: str) -> Column:
    """Check that the coordinates are in range and not (0, 0), the sentinel for an unknown location."""
    return coordinates_in_range(lat, lng) & F.expr(f"{lat} != 0 OR {lng} != 0")


def haversine_miles(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Compute the great-circle distance in miles between two points using the haversine formula."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lng_b} - {lng_a}) / 2), 2)"
    )
    return F.expr(f"2 * {EARTH_RADIUS_MILES}D * asin(sqrt(least({haversine}, 1D)))")


def unit_vector(lat: str = "lat", lng: str = "lng") -> dict[str, Column]:
    """Return x, y and z columns on the unit sphere, avoiding special cases at the poles and the antimeridian."""
    return {
        "x": F.expr(f"cos(radians({lat})) * cos(radians({lng}))"),
        "y": F.expr(f"cos(radians({lat})) * sin(radians({lng}))"),
        "z": F.expr(f"sin(radians({lat}))"),
    }


def miles_to_chord(miles: float) -> float:
    """Convert a great-circle distance in miles to a chord length on the unit sphere."""
    return 2 * math.sin(min(miles / EARTH_RADIUS_MILES, math.pi) / 2)


def chord_to_miles(chord_length: Column) -> Column:
    """Convert a column of chord lengths to miles; the inverse of ``miles_to_chord``."""
    return 2 * EARTH_RADIUS_MILES * F.asin(F.least(chord_length / 2, F.lit(1.0)))
