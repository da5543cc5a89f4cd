"""Statistical and machine learning models for telemetry.

Per-sensor models have closed-form solutions computed by aggregation. Fleet-wide models use MLlib.
"""
