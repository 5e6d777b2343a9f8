"""Queries and jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs also write outputs to an optional ``output_dir``, which defaults to a directory under
``spark.checkpoint.dir``.
"""
