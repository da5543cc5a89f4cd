"""Telemetry sources and sinks: topics, Parquet tables, the catalog and databases."""
