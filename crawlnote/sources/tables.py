"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Reads are lazy: Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
