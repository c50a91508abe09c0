"""Result tables: versions side by side, and models trained by several jobs at once."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from crashscope.sources.sinks import read_written, saved_version, stored, table_location, write_table


def test_jobs_that_write_one_table_side_by_side_all_succeed(spark, tmp_path):
    root = str(tmp_path)
    with ThreadPoolExecutor(6) as pool:
        sizes = list(pool.map(lambda n: stored(spark.range(n), "shared", root).count(), range(1, 7)))
    assert sizes == list(range(1, 7))
    write_table(spark.range(40), "shared", root)
    assert read_written(spark, "shared", root).count() == 40


def test_a_version_counts_once_it_is_complete(spark, tmp_path):
    root = str(tmp_path)
    assert saved_version(spark, "late", root) is None
    with pytest.raises(FileNotFoundError):
        read_written(spark, "late", root)
    write_table(spark.range(3), "late", root)
    unfinished = tmp_path / "late" / "version=v99999999999999999999-unfinished" / "_temporary"
    unfinished.mkdir(parents=True)
    assert read_written(spark, "late", root).count() == 3


def test_partitioned_tables_keep_column_order(spark, tmp_path):
    table = spark.range(9).selectExpr("id % 3 as part", "id")
    assert stored(table, "parts", str(tmp_path), partition_by=["part"]).columns == ["part", "id"]


def models_table(spark) -> str:
    """Name of the model table that was written last."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    folders = hadoop.Path(table_location(spark, "boosted_trees_model_*"))
    found = folders.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folders)
    return max(found, key=lambda status: status.getModificationTime()).getPath().getName()
