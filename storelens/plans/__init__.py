"""Queries and jobs over a landing zone: each takes ``(spark, landing_dir)``
plus optional parameters and returns a DataFrame."""
