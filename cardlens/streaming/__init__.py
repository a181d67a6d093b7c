"""Structured Streaming jobs over landed daily price files."""
