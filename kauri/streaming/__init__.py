"""Structured Streaming jobs that keep the cleaned archive and published tables current."""
