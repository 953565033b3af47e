"""Ingestion, warehousing and reporting of a freight carrier's data on Apache Spark."""

__version__ = "0.1.0"
