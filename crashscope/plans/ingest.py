"""Ingestion queries: CSV drops, corrections (batch and streaming) and the streamed feed."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from crashscope.schema import ACCIDENT_COLUMNS
from crashscope.session import output_root
from crashscope.sources import csv_drop, merge
from crashscope.sources.sinks import stored, write_table
from crashscope.sources.tables import read_accidents, read_csv_lines, read_updates, table_path
from crashscope.streaming import feed


def csv_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_drop.quarantine(read_csv_lines(spark, data_dir))


def append_new_records(records: DataFrame, target: str) -> int:
    """Append records whose id is not yet in the table at `target`; a rerun adds nothing. Returns rows added."""
    spark = records.sparkSession
    try:
        existing = spark.read.parquet(target).select("id")
        new = records.join(existing, "id", "left_anti")
    except AnalysisException:
        new = records
    new = new.select(*ACCIDENT_COLUMNS)
    added = new.count()
    if added:
        new.write.mode("append").parquet(target)
    return added


def csv_drop_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Parse the delivered files into typed records (one per id), check headers, quarantine bad lines, append new records."""
    lines = read_csv_lines(spark, data_dir)
    problems = csv_drop.header_problems(lines).collect()
    for p in problems:
        print(f"header of {p['file_name']}: unknown {list(p['unknown'])}, missing {list(p['missing'])}")
    write_table(csv_drop.quarantine(lines), "csv_quarantine")
    written = stored(csv_drop.typed_records(lines), "csv_drop_records")
    append_new_records(written.select(*ACCIDENT_COLUMNS), target or f"{output_root(spark)}/accident_records")
    return written


def accidents_upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current record per id after all corrections; written as the newest version of the merged table."""
    return stored(merge.apply_updates(read_accidents(spark, data_dir), read_updates(spark, data_dir)), "accidents_current")


def _stream_dir(spark: SparkSession, name: str, source: str) -> str:
    key = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    return f"{output_root(spark)}/streams/{name}_{key}"


def accident_updates_stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    src = table_path(data_dir, "accident_updates")
    out = _stream_dir(spark, "updates_merge", src)
    return feed.stream_merge(spark, read_accidents(spark, data_dir), src, out, f"{out}/_checkpoint").select(
        *ACCIDENT_COLUMNS
    )


def stream_ingest_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    src = table_path(data_dir, "accidents")
    out = _stream_dir(spark, "ingest_dedupe", src)
    return feed.ingest_dedupe(spark, src, f"{out}/records", f"{out}/_checkpoint")


def stream_daily_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    src = table_path(data_dir, "accidents")
    out = _stream_dir(spark, "daily_state", src)
    return feed.stream_counts(spark, src, out, f"{out}/_checkpoint", "daily_state").select("state", "day", "accidents")


def stream_hourly_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    src = table_path(data_dir, "accidents")
    out = _stream_dir(spark, "hourly_window", src)
    res = feed.stream_counts(spark, src, out, f"{out}/_checkpoint", "hourly_window")
    return res.select("window_start", "accidents", "severe")

