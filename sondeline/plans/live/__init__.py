"""The live readings view, its charts and request replay."""
