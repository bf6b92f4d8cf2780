"""End-to-end jobs.  Each job takes a Spark session and the folder that holds
its input tables (one ``<name>.parquet`` per table) and returns a DataFrame."""
