"""Batch jobs that modify stored tables. Each is idempotent and safe to rerun after a failure."""
