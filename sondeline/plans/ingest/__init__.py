"""Ingestion of device samples through the topic into the readings and windows tables."""
