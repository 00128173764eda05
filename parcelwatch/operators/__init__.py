"""Reusable DataFrame operators: pivots, key-set joins, ranking, spatial joins, statistics."""
