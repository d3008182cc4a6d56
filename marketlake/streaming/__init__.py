"""Structured Streaming jobs over the landed bar and article streams."""
