"""Reading the loader's input tables from a folder of Parquet datasets.

Each table is ``<folder>/<name>.parquet``. Reads are lazy, so column pruning and
filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Landed CSV files, their physical lines, pre-split dotted records, the stored
# users table and logged listing requests.
TABLE_NAMES = ["csv_files", "csv_lines", "dotted_records", "user_store", "listing_requests"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet dataset ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
