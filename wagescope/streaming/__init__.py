"""Structured Streaming jobs that keep the raw log and the listing fact current."""
