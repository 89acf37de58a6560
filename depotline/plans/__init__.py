"""Finished jobs: each function of ``(spark, source_dir)`` reads the source tables and returns a dataset."""
