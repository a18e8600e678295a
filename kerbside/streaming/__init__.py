"""Structured Streaming jobs over report deliveries and person files."""
