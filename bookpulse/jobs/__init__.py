"""Runnable jobs: each takes a Spark session and the folder of source tables
and returns the job's result as a DataFrame (read back from storage when the
job writes tables)."""
