"""Runnable jobs: each takes a Spark session and the folder holding the
tables (``<name>.parquet`` per table) and returns the job's DataFrame."""
