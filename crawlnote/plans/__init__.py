"""End-to-end jobs: annotation builders, index queries, merges and reports.

Every job function takes ``(spark, data_dir, **parameters)`` where ``data_dir``
holds the input tables as ``<name>.parquet``, and returns a lazy DataFrame.
"""
