"""Geospatial expressions for coordinates in degrees, assuming a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Earth's mean radius.
EARTH_RADIUS_KM = 6371.0088


def distance_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the great-circle distance in km, or null if a coordinate is null or not finite."""
    lat_term = F.sin(F.radians(F.col(lat_b) - F.col(lat_a)) / 2)
    lng_term = F.sin(F.radians(F.col(lng_b) - F.col(lng_a)) / 2)
    haversine = (
        lat_term * lat_term
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lng_term * lng_term
    )
    # Rounding can push the haversine just outside [0, 1]. Unlike least(), abs() propagates nulls.
    half_angle = F.atan2(F.sqrt(F.abs(haversine)), F.sqrt(F.abs(1 - haversine)))
    return F.nanvl(half_angle * (2 * EARTH_RADIUS_KM), F.lit(None))


def distance_m(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the great-circle distance, rounded half up to whole metres."""
    return F.floor(distance_km(lat_a, lng_a, lat_b, lng_b) * 1000 + 0.5)


def is_on_globe(lat: str, lng: str) -> Column:
    """Check whether both coordinates are non-null and within their valid ranges."""
    return F.col(lat).between(-90, 90) & F.col(lng).between(-180, 180)


def cartesian_m(lat: Column | str, lng: Column | str) -> list[Column]:
    """Convert a position to Earth-centred Cartesian coordinates (x, y, z) in metres."""
    radius = EARTH_RADIUS_KM * 1000
    xy_radius = F.cos(F.radians(lat)) * radius
    return [
        xy_radius * F.cos(F.radians(lng)),
        xy_radius * F.sin(F.radians(lng)),
        F.sin(F.radians(lat)) * radius,
    ]


def format_location(lat: str, lng: str) -> Column:
    """Format a position as `lat,lng` for map widgets; null if either coordinate is null."""
    return F.concat(F.col(lat).cast("string"), F.lit(","), F.col(lng).cast("string"))
