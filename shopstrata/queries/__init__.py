"""Predefined jobs and reports over an archive of batches.

Each takes a SparkSession and `sf_dir`, the folder of the archive's tables, and returns a DataFrame.
Queries that write tables use a new folder under `spark.checkpoint.dir`, so calls are isolated from
each other. The `sql` folder holds independent reference queries for the tests.
"""
