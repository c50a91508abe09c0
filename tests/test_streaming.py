"""Streams stopped and restarted from saved progress end at the batch results."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from crashscope.sources import merge
from crashscope.sources.tables import read_accidents, read_updates
from crashscope.streaming import feed


def _split_into_files(df, folder, parts):
    keyed = df.withColumn("_part", F.abs(F.xxhash64("id")) % parts)
    for p in range(parts):
        keyed.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))
    return [os.path.join(folder, f"part{p}") for p in range(parts)]


def test_dedupe_stream_restart_equals_batch(spark, data_dir):
    raw = read_accidents(spark, data_dir)
    work = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(work, "src")
    os.makedirs(src)
    staged = _split_into_files(raw.unionByName(raw.limit(50)), os.path.join(work, "staged"), 3)
    out, ckpt = os.path.join(work, "records"), os.path.join(work, "ckpt")
    for i, part in enumerate(staged):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(src, f"{i}-{name}"))
        got = feed.ingest_dedupe(spark, src, out, ckpt)
    ids = [r["id"] for r in got.select("id").collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r["id"] for r in raw.select("id").distinct().collect()}
    again = feed.ingest_dedupe(spark, src, out, ckpt)
    assert again.count() == len(ids)


def test_update_stream_equals_batch_merge(spark, data_dir):
    base = read_accidents(spark, data_dir)
    updates = read_updates(spark, data_dir)
    work = tempfile.mkdtemp(prefix="stream-test-")
    staged = _split_into_files(updates, os.path.join(work, "staged"), 2)
    src = os.path.join(work, "src")
    os.makedirs(src)
    out = os.path.join(work, "out")
    for i, part in enumerate(reversed(staged)):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(src, f"{i}-{name}"))
        got = feed.stream_merge(spark, base, src, out, os.path.join(work, "ckpt"))
    want = merge.apply_updates(base, updates)
    cols = ["id", "severity", "state", "start_time"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == sorted(map(tuple, want.select(*cols).collect()), key=str)


def test_backlog_of_many_files_is_one_batch(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(work, "src")
    spark.range(60).selectExpr("cast(id % 40 as string) as id", "'TX' as state", "'2020-01-02 03:04:05' as start_time").repartition(6).write.parquet(src)
    got = feed.stream_counts(spark, src, os.path.join(work, "out"), os.path.join(work, "ckpt"), "daily_state")
    assert [r["accidents"] for r in got.collect()] == [40]
    assert [name for name in os.listdir(os.path.join(work, "ckpt", "commits")) if name.isdigit()] == ["0"]
