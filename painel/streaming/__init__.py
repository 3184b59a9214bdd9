"""Structured Streaming jobs over job-flow files as they land."""
