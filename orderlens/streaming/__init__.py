"""Structured Streaming jobs that score requests as they arrive."""
