"""Structured Streaming jobs that keep ranking inputs up to date as actions arrive."""
