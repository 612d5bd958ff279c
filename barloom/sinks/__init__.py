"""Output sinks: CSV directories, catalog tables, databases and updatable tables."""
