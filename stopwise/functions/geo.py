"""Distance, elapsed time and speed as built-in column expressions.

All three stay inside whole-stage code generation; nothing here calls Python
per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used by the great-circle distance.
EARTH_RADIUS_KM = 6371.0

# Travel speed, in km/h, at or above which a move is treated as impossible.
DEFAULT_MAX_KMH = 36.0

MICROS_PER_HOUR = 3_600_000_000


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in kilometres between two points in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    a = F.least(a, F.lit(1.0))
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``, as a long."""
    return F.timestamp_diff("MICROSECOND", start, end)


def whole_hours(start: Column, end: Column) -> Column:
    """Elapsed hours from ``start`` to ``end``, truncated toward zero, as a long.

    Works on wall-clock timestamps without a zone, so no daylight-saving shift
    can creep in.
    """
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.when(micros >= 0, F.floor(micros / MICROS_PER_HOUR)).otherwise(-F.floor(-micros / MICROS_PER_HOUR)).cast("long")


def exact_hours(start: Column, end: Column) -> Column:
    """Elapsed hours from ``start`` to ``end`` as a double."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(float(MICROS_PER_HOUR))


def speed_kmh(km: Column, hours: Column) -> Column:
    """Speed in km/h; null when no time elapsed."""
    return F.when(hours != 0, km / hours.cast("double"))
