"""Readers for input tables, provider responses and landed CSV files."""
