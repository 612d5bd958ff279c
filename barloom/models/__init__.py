"""Models for forecasting, factor analysis, clustering and portfolio optimisation."""
