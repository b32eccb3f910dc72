"""Predefined reports. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries that wrap a job run it in a temporary warehouse and return its stored output,
so they never modify their inputs or a real warehouse.
"""
