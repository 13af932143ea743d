"""Runnable jobs.

Each job takes a SparkSession and a directory of ``NAME.parquet`` tables and returns a DataFrame.
Jobs that write also take ``warehouse_dir``, which defaults to a new directory in shared storage.
No job modifies the data directory. Reports also accept a warehouse root in its place.
"""
