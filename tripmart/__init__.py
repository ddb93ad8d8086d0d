"""A bike-share data warehouse and analytics, built on PySpark."""

__version__ = "0.1.0"
