"""Views and alerts updated incrementally from the message stream."""
