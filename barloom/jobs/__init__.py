"""Batch jobs that chain sources, operators and sinks and write their output to storage."""
