"""Streaming ingestion of the accident feed and its corrections.

Each stream is a Structured Streaming query whose micro-batches are handled
with `foreachBatch`. Exactly-once results across stops and restarts come
from two things: the query's checkpoint (which batches were committed) and
sink tables partitioned by batch id and written with dynamic partition
overwrite. A batch that is replayed after a failure rewrites only its own
partition, and it compares itself only with partitions of earlier batches,
so the final tables never skip or double-apply anything.

No watermark is used: rows are kept however late they arrive. The
de-duplication state lives in the sink table on shared storage rather than
in executor memory, so it grows with storage, not with a task's heap.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from crashscope.functions.columns import lenient_timestamp, nan_to_null
from crashscope.schema import ACCIDENT_COLUMNS, ACCIDENT_SCHEMA, DOUBLE_COLUMNS, TIME_TEXT_COLUMNS
from crashscope.sources import merge

#: Size of the files that one batch takes, unless their number is given.
BATCH_BYTES = 64 << 30


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write `df` as partition batch_id of the table at `path`, replacing only that partition."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _earlier(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    t = _read_or_empty(spark, path, schema + ", batch_id long")
    return t.where(F.col("batch_id") < batch_id)


def typed_feed_rows(df: DataFrame) -> DataFrame:
    """Feed rows with times parsed (junk to null) and NaN doubles turned to null; other columns unchanged."""
    out = {c: lenient_timestamp(c) for c in TIME_TEXT_COLUMNS}
    out.update({c: nan_to_null(c) for c in DOUBLE_COLUMNS})
    return df.withColumns(out).select(*ACCIDENT_COLUMNS)


RECORD_SCHEMA = ", ".join(
    f"{c} {'timestamp_ntz' if c in TIME_TEXT_COLUMNS else t}"
    for c, t in [(f.name, f.dataType.simpleString()) for f in ACCIDENT_SCHEMA]
)


def _source(spark: SparkSession, source: str, schema) -> tuple[str, str | None]:
    """A file stream reads a folder: a single file becomes its folder plus a name filter.

    Spark lists the files, so this also works for storage that only Spark reads.
    """
    if source.endswith(".parquet"):
        files = spark.read.schema(schema).parquet(source).inputFiles()
        if len(files) == 1 and unquote(files[0]).split("/")[-2:] == source.split("/")[-2:]:
            return os.path.dirname(source), os.path.basename(source)
    return source, None


def parquet_stream(spark: SparkSession, source: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """New files as a stream, in batches of BATCH_BYTES or of `files_per_batch` files.

    Every batch is compared with all earlier ones, so a backlog of many files is best taken in few batches.
    """
    folder, name = _source(spark, source, schema)
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(*limit)
    if name:
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder)


def feed_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The accident feed read as a stream of Parquet files (a folder, or one file)."""
    return parquet_stream(spark, source_dir, ACCIDENT_SCHEMA, files_per_batch)


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True):
    """Run `handler` on every micro-batch; returns the query (finished when `available_now`)."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def dedupe_handler(records_path: str) -> Callable[[DataFrame, int], None]:
    """Append each batch's records whose id is not already in the record table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = typed_feed_rows(batch).dropDuplicates(["id"])
        seen = _earlier(spark, records_path, RECORD_SCHEMA, batch_id).select("id")
        _write_batch(fresh.join(seen, "id", "left_anti"), records_path, batch_id)

    return handle


def ingest_dedupe(spark: SparkSession, source_dir: str, records_path: str, checkpoint: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Stream the feed into a typed record table with one row per id; returns the table."""
    run_stream(feed_stream(spark, source_dir, files_per_batch), dedupe_handler(records_path), checkpoint)
    return spark.read.parquet(records_path).select(*ACCIDENT_COLUMNS)


def counts_handler(records_path: str, deltas_path: str, result_path: str,
                   keys: Callable[[DataFrame], DataFrame], key_names: list[str], measures: str) -> Callable:
    """Per batch: new ids go to the record table, their counts to a per-batch delta table,
    and the result table is rebuilt as the sum of all deltas (small: one row per key per batch)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = typed_feed_rows(batch).dropDuplicates(["id"])
        seen = _earlier(spark, records_path, RECORD_SCHEMA, batch_id).select("id")
        new = fresh.join(seen, "id", "left_anti")
        _write_batch(new.select("id"), records_path, batch_id)
        _write_batch(keys(new), deltas_path, batch_id)
        deltas = spark.read.parquet(deltas_path)
        sums = [F.sum(m).cast("long").alias(m) for m in measures.split(",")]
        deltas.groupBy(*key_names).agg(*sums).write.mode("overwrite").parquet(result_path)

    return handle


def daily_state_keys(df: DataFrame) -> DataFrame:
    day = F.to_date(F.col("start_time"))
    return df.where(F.col("state").isNotNull() & day.isNotNull()).groupBy("state", day.alias("day")).agg(
        F.count(F.lit(1)).alias("accidents")
    )


def hourly_window_keys(df: DataFrame) -> DataFrame:
    start = F.date_trunc("hour", F.col("start_time")).cast("timestamp_ntz")
    return df.where(F.col("start_time").isNotNull()).groupBy(start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("accidents"), F.count_if(F.col("severity") >= 3).alias("severe")
    )


def stream_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, kind: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Maintain per-key counts of distinct ids from the feed; `kind` is 'daily_state' or 'hourly_window'."""
    if kind == "daily_state":
        keys, names, measures = daily_state_keys, ["state", "day"], "accidents"
    else:
        keys, names, measures = hourly_window_keys, ["window_start"], "accidents,severe"
    handler = counts_handler(f"{out_dir}/ids", f"{out_dir}/deltas", f"{out_dir}/result", keys, names, measures)
    run_stream(feed_stream(spark, source_dir, files_per_batch), handler, checkpoint)
    return spark.read.parquet(f"{out_dir}/result")


UPDATE_SCHEMA = "update_id bigint, action string, revised_at timestamp_ntz, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in ACCIDENT_SCHEMA
)


def updates_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    return parquet_stream(spark, source_dir, UPDATE_SCHEMA, files_per_batch)


def merge_handler(base: DataFrame, log_path: str, merged_path: str) -> Callable[[DataFrame, int], None]:
    """Per batch: log updates not logged by earlier batches, then rebuild the merged table from base + log."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.dropDuplicates(["update_id"])
        seen = _earlier(spark, log_path, UPDATE_SCHEMA, batch_id).select("update_id")
        _write_batch(fresh.join(seen, "update_id", "left_anti"), log_path, batch_id)
        log = spark.read.parquet(log_path).drop("batch_id")
        merge.apply_updates(base, log).write.mode("overwrite").parquet(merged_path)

    return handle


def stream_merge(spark: SparkSession, base: DataFrame, source_dir: str, out_dir: str, checkpoint: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Apply corrections as they arrive; the merged table after each batch equals the batch merge of everything seen."""
    handler = merge_handler(base, f"{out_dir}/log", f"{out_dir}/merged")
    run_stream(updates_stream(spark, source_dir, files_per_batch), handler, checkpoint)
    return spark.read.parquet(f"{out_dir}/merged")
