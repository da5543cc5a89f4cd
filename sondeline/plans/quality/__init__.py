"""Data quality audits for messages, samples and readings."""
