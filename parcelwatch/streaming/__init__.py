"""Structured Streaming jobs that keep current tables and alerts up to date."""
