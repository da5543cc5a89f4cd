"""Per-sensor health analysis over time."""
