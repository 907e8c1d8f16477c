"""Structured Streaming jobs driven by the object-created feed."""
