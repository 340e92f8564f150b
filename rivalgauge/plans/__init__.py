"""Batch jobs. Each takes a SparkSession and its inputs, and returns a DataFrame.

Jobs that write output accept an `output_dir`, which defaults to a new folder under the
session's `spark.checkpoint.dir`. Each `*_sql` module holds DuckDB reference queries for the jobs
in its sibling module. The tests compare their results.
"""
