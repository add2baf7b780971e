"""Structured Streaming jobs.

Each job processes the files available in its input table and then returns its persisted result.
Rerunning it with the same ``out_dir`` resumes from its checkpoint. Jobs use no watermark unless one
is requested, so late rows are never dropped by default.
"""
