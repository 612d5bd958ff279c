"""Ready-to-run queries. Each takes a SparkSession and an input directory and returns a DataFrame.

A query that writes output uses a new directory under ``spark.checkpoint.dir`` and returns the
written data. To set the paths or other parameters, call the underlying jobs and operators directly.
"""
