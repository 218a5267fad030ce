"""Structured Streaming jobs that keep the panel, feature and score tables current."""
