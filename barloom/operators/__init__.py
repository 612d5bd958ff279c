"""Market calculations implemented as DataFrame transformations."""
