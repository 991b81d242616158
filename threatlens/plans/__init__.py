"""Predefined jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

They are thin wrappers that pass the directory's tables to library functions. Jobs that write output
use a new directory under ``spark.checkpoint.dir``; call the underlying function to choose the location.
"""
