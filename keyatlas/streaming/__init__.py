"""Structured Streaming jobs that keep profiles, counts and alerts up to date."""
