"""Runnable jobs: each reads its tables from a data folder and returns the result DataFrame.

Every function here takes ``(spark, root, **parameters)`` where ``root`` is
the folder holding ``<table>.parquet`` datasets.
"""
