"""End-to-end jobs over the retail tables; each takes ``(spark, base_dir)`` and returns a DataFrame."""
