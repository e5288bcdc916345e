"""Cohort analytics for recurring subscription payments, on Apache Spark."""

__version__ = "0.1.0"
