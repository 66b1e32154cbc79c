"""Jobs and reports: each takes ``(spark, tables_dir, ...)`` and returns a DataFrame."""
