"""Structured Streaming jobs that process topic messages from any source."""
