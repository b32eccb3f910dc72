"""Seasonal retail demand analytics and a market knowledge base, built on PySpark."""

__version__ = "0.1.0"
