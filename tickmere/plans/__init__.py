"""Batch jobs, organised by domain.

Every job takes a SparkSession and a source of input tables and returns a DataFrame. Jobs that also
write tables write them under ``out_dir``, which defaults to a new directory on shared storage.
"""
