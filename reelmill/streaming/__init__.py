"""Structured Streaming jobs that incrementally update tables from ratings and catalog changes."""
