"""Named queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a directory of ``<table>.parquet`` inputs or a warehouse, and is never modified.
Queries that write use a new warehouse under the session's shared scratch directory.
"""
