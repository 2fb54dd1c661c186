"""Reusable DataFrame operators: bounded broadcast, ranking, sketches, graphs."""
