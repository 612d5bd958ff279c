"""Structured Streaming jobs that incrementally update tables from bars, responses or trades."""
