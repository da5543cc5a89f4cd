"""Ingestion, maintenance and analysis of environmental sensor telemetry on Apache Spark."""

__version__ = "0.1.0"
