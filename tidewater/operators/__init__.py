"""Reusable DataFrame operators: rule checks, latest-by-key, positions, merges, graphs, sketches."""
