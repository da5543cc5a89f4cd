"""The trend view and historical statistics over windowed aggregates."""
