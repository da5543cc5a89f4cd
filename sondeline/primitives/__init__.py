"""Exact algorithms that stay parallel under heavy key skew.

These primitives are domain-agnostic. The operators compose them into the telemetry jobs.
"""
