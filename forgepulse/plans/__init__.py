"""Whole jobs over an archive directory: each function takes ``(spark, base_dir)``."""
