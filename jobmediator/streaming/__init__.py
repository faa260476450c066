"""Structured Streaming jobs that keep the integrated tables current."""
