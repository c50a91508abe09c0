"""Readers for the delivered tables.

Each table is one Parquet dataset in a data folder. Readers select columns
by name so a scan prunes to what a query uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashscope.schema import ACCIDENT_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered accident records, all 46 columns in stored order."""
    return read_table(spark, data_dir, "accidents").select(*ACCIDENT_COLUMNS)


def read_accidents_in_stored_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident records with their storage position (file path, row index).

    Stored order is files in name order, then rows in file order; it comes
    from Parquet metadata, so it holds however Spark splits the files.
    """
    raw = read_table(spark, data_dir, "accidents")
    return raw.select(
        *ACCIDENT_COLUMNS,
        F.col("_metadata.file_path").alias("_file_path"),
        F.col("_metadata.row_index").alias("_row_index"),
    )


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accident_updates")


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accident_csv_lines")


def read_slice_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "slice_requests")
