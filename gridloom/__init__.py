"""Spark jobs for daily electricity consumption, weather and demand forecasting."""

__version__ = "0.1.0"
