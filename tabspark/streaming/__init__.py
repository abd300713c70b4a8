"""Structured Streaming jobs over weather deliveries."""
