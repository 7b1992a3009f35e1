"""Structured Streaming jobs that keep activity and sensor summaries current."""
