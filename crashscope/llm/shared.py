"""Helpers that several corpus operators use: stored intermediate tables, words and seeded samples."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from crashscope.session import ensure_checkpoint_dir, shuffles_removed

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: Folders that `stored` has written since the innermost `noted_folders` began, if any.
WRITTEN: ContextVar[list[str] | None] = ContextVar("written", default=None)


@contextmanager
def noted_folders() -> Iterator[list[str]]:
    """A list of the folders that `stored` writes inside, for `remove_folders` once nothing reads them any more."""
    written: list[str] = []
    token = WRITTEN.set(written)
    try:
        yield written
    finally:
        WRITTEN.reset(token)


def remove_folders(spark: SparkSession, written: list[str]) -> None:
    """Removes intermediate tables that `noted_folders` has listed in this run."""
    for path in written:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written as Parquet to a new folder under the shared checkpoint folder, and read again.

    Later steps then read the finished rows: nothing is computed twice, and a lost executor repeats
    a read, not the whole lineage.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    if (written := WRITTEN.get()) is not None:
        written.append(path)
    with shuffles_removed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def holds_numbers(vector: str) -> Column:
    """Whether a vector column is neither null nor empty, and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def words(text: str) -> list[str]:
    """The words of a text, in order."""
    for space in "\n\t\r\x0b\x0c":
        text = text.replace(space, " ")
    return [word for word in text.split(" ") if word]


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, most: int) -> list[tuple[str, int]]:
    """At most `most` (text, 0/1 label) pairs for fitting a model on the driver, chosen by a hash of the id.

    The bound is the only limit on what is collected. A null text counts as empty, a document
    labelled twice takes the smaller label, and rows without a label are left out.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    rows = (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), F.min("label").alias("label"))
        .collect()
    )
    return [(row.text, int(row.label)) for row in sorted(rows, key=lambda row: row.doc_id)]
