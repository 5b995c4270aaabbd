"""Spark-native analytics for check-in trajectories.

Users visit categorised, geolocated venues; each visit is a check-in with a
time and a per-user position ``tpos``.  This package cleans raw check-ins,
prunes repeated and impossibly fast stops, builds and searches a property
graph of stops, venues and categories, and answers path questions such as
who went Home -> Station -> Airport, who made a same-day round trip and
which day held each user's longest journey.

Every operator is a function from DataFrames to DataFrames, so Catalyst
plans the whole job; see ``stopwise.plans.jobs`` for ready-made jobs that
read a folder of Parquet tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
