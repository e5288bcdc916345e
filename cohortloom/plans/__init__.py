"""Batch jobs.

Each job takes a Spark session, the location of the input tables and keyword options, and returns
its result. A job that writes output reads it back and returns it; if no output location is given,
it writes to a new folder under `spark.checkpoint.dir`. Each module has a `<module>_sql.py` with
DuckDB reference queries for the default options, and the tests compare the two results.
"""
