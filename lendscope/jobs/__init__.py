"""Batch jobs. Each takes a SparkSession and the input directory, and returns a DataFrame.

Jobs that write files accept an ``output_dir``, which defaults to a new directory in the cluster's
shared storage.
"""
