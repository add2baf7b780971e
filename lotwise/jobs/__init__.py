"""Batch entry points.

Every job takes a SparkSession and ``data_dir``, the input table directory, and returns a
DataFrame. Jobs that write output also take ``out_dir``, which defaults to a new directory under
the cluster's shared directory.
"""
