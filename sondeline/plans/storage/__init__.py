"""Setup, repair and cleanup of the stored tables."""
