"""Scalar column expressions: geometry, time and text parsing."""

from stopwise.functions.geo import (
    DEFAULT_MAX_KMH,
    EARTH_RADIUS_KM,
    exact_hours,
    haversine_km,
    speed_kmh,
    whole_hours,
)

__all__ = [
    "DEFAULT_MAX_KMH",
    "EARTH_RADIUS_KM",
    "exact_hours",
    "haversine_km",
    "speed_kmh",
    "whole_hours",
]
