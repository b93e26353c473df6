"""A weather-history warehouse on PySpark: API responses, landed JSON, bronze, silver and reports."""

__version__ = "0.1.0"
