"""Complete jobs; each public job takes ``(spark, source_dir)`` and returns a DataFrame."""
