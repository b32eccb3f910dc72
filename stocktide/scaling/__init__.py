"""Joins and window operations that preserve parallelism on skewed keys."""
