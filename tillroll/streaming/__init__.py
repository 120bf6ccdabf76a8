"""Structured Streaming jobs over the landing folder of daily files."""
