"""Reusable DataFrame operators: dedup, projections, checks, sinks, merges."""
