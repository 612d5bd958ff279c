"""Query plan patterns that keep joins, rankings and iterations balanced on large, skewed data."""
