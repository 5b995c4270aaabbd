"""Structured Streaming jobs that keep cleaned trajectories and per-user figures current."""
