"""Structured Streaming jobs that keep the resolved facts and calls current."""
