"""Transformation logic for every job: DataFrame-to-DataFrame functions that write no outputs."""
