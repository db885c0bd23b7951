"""Structured Streaming jobs that keep saved tables current as purchases arrive."""
