"""Fleet-wide and spatial analytics."""
