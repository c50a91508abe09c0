"""Writing result tables: one named Parquet table per result, kept in versions.

Every run writes a new folder `<root>/<name>/version=v<time>-<random>`, which counts as soon as Spark has
marked it complete. Jobs that write one table side by side therefore never touch each other's files, and
a query that still reads the version before goes on reading it. Old versions are left for the storage's
own clean-up, since another job may be using them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crashscope.session import ensure_checkpoint_dir, output_root, shuffles_removed


def table_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    return f"{(root or output_root(spark)).rstrip('/')}/{name}"


def write_table(
    df: DataFrame,
    name: str,
    root: str | None = None,
    partition_by: Sequence[str] | None = None,
) -> str:
    """Write `df` as the newest version of table `name` under the output root; returns the version's folder."""
    path = f"{table_location(df.sparkSession, name, root)}/version=v{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    with shuffles_removed(df.sparkSession):
        df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(path, partitionBy=partition_by)
    return path


def saved_version(spark: SparkSession, name: str, root: str | None = None) -> str | None:
    """Folder of the newest complete version of a table, or None if there is none yet."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    marks = hadoop.Path(f"{table_location(spark, name, root)}/version=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return max((status.getPath().getParent().toString() for status in found or []), default=None)


def read_written(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """The newest complete version of a table."""
    path = saved_version(spark, name, root)
    if path is None:
        raise FileNotFoundError(f"table {name} has no complete version in {table_location(spark, name, root)}")
    return spark.read.parquet(path)


def stored(df: DataFrame, name: str, root: str | None = None, partition_by: Sequence[str] | None = None) -> DataFrame:
    """`df` written as the newest version of a table, and read back from exactly that version."""
    path = write_table(df, name, root, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def saved_step(df: DataFrame, name: str) -> DataFrame:
    """An intermediate result of a job, written once to the shared checkpoint folder and read from there.

    Unlike `checkpoint()` it computes its rows only once, and later steps know how large it is.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
