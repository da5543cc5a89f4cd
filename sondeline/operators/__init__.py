"""DataFrame transformations for telemetry data.

Empty input produces an empty result with the expected output schema.
"""
