"""Reusable DataFrame operators: grouping, skew-aware joins, ranking, graph search, sketches, prediction."""
