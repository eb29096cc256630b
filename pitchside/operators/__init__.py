"""Reusable DataFrame operators: keys, size-checked joins, ranking, resolution."""
