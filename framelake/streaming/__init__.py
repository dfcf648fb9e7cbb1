"""Structured Streaming jobs that incrementally update tables and media files."""
