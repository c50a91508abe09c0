"""Approximate aggregates for inputs too large for exact answers.

All run as one distributed aggregation with bounded per-group state
(sketches), so a heavy key or a huge group never gathers its values in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashscope.operators.quantiles import long_values


def distinct_per_group(df: DataFrame, group: str, value: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per non-null group."""
    return (
        df.where(F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.approx_count_distinct(value, rsd).alias("approx"))
    )


def quartiles(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quartiles per numeric column; rank error at most count / accuracy."""
    vals = long_values(df, columns)
    got = vals.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(columns)], "_ord int, column_name string")
    return names.join(F.broadcast(got), "column_name", "left").orderBy("_ord").select(
        "column_name",
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"),
    )


def approx_medians(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000) -> dict:
    """Approximate median per column: a present value within count / accuracy ranks of the middle."""
    vals = long_values(df, columns)
    rows = vals.groupBy("column_name").agg(F.percentile_approx("value", 0.5, accuracy).alias("m")).collect()
    found = {r["column_name"]: r["m"] for r in rows}
    return {c: found.get(c) for c in columns}


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Values holding at least `share` of all rows, with their counts.

    Counting per value aggregates partially inside each task, so the shuffle
    carries at most one row per distinct value and task; the total row count
    comes from the same aggregated rows.
    """
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counted.agg(F.sum("n")).collect()[0][0] or 0
    return counted.where(F.col(key).isNotNull() & (F.col("n") >= F.lit(share * total)))
