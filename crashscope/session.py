"""Session settings and the shared folders a job writes to.

A job never invents a machine-local folder: written tables go under the
output root and lineage checkpoints under the session's checkpoint folder,
both of which name shared storage on a cluster.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.crashscope.output.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "crashscope", **conf: str) -> SparkSession:
    """A session with the settings the library relies on.

    Times in the data carry no zone, so the session zone is pinned to UTC;
    adaptive execution coalesces small shuffles and splits skewed joins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Folder that holds written result tables.

    `spark.crashscope.output.dir` when set, else the session's warehouse folder.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder, taken from the session.

    Uses the folder already set on the context, else `spark.checkpoint.dir`. Only a local session may
    go without: it then uses a folder under the output root. On a cluster that could be a disk that
    other machines can't read, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to storage that the driver and all executors share")
        configured = os.path.join(output_root(spark), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside remove their shuffle files as soon as they end.

    Spark otherwise keeps them until the driver's next garbage collection, so a job of many steps would
    hold the shuffles of all of them on disk. Meant for writes, whose rows are read back from their table.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
