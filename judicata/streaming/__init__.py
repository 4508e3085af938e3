"""Structured Streaming jobs over judgment and metadata files as they land."""
