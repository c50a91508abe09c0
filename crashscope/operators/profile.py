"""Profiles of a table: shape and schema, missing values, numeric description."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashscope.operators.quantiles import exact_percentiles, long_values


def schema_rows(df: DataFrame, stage: str, rows: int) -> list[tuple]:
    """(stage, ordinal, column_name, data_type, rows) for every column of `df`."""
    return [(stage, i + 1, f.name, f.dataType.simpleString(), rows) for i, f in enumerate(df.schema)]


def shape_schema(stages: dict[str, DataFrame]) -> DataFrame:
    """One row per stage and column with its type and the stage's row count."""
    spark = next(iter(stages.values())).sparkSession
    rows = []
    for stage, df in stages.items():
        rows.extend(schema_rows(df, stage, df.count()))
    return spark.createDataFrame(
        rows, "stage string, ordinal int, column_name string, data_type string, rows bigint"
    )


def missing_profile(df: DataFrame) -> DataFrame:
    """Count and percentage of missing values per column, for columns with any.

    Missing is null, or NaN in a floating column. Percentages round half to
    even to two decimals; rank is by percentage descending, then name.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema:
        c = F.col(f.name)
        miss = c.isNull() | F.isnan(c) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else c.isNull()
        aggs.append(F.count_if(miss).alias(f.name))
    wide = df.agg(*aggs)
    long = wide.unpivot("_rows", [f.name for f in df.schema], "column_name", "missing")
    pct = F.bround(F.col("missing") * 100.0 / F.col("_rows"), 2)
    ranked = long.where(F.col("missing") > 0).withColumn("missing_pct", pct)
    w = Window.orderBy(F.desc("missing_pct"), F.asc("column_name"))
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "column_name",
        F.col("missing").cast("long").alias("missing"),
        "missing_pct",
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per numeric column.

    Null and NaN are missing. Quartiles are exact, at fractional rank
    p * (count - 1), found by the distributed rank search.
    """
    spark = df.sparkSession
    values = long_values(df, columns)
    stats = values.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = exact_percentiles(values, "column_name", "value", [0.25, 0.5, 0.75])
    qrows = [(i, c, *quart.get(c, (0, [None, None, None]))[1]) for i, c in enumerate(columns)]
    order = spark.createDataFrame(qrows, "_ord int, column_name string, q25 double, q50 double, q75 double")
    out = order.join(stats, "column_name", "left")
    return out.orderBy("_ord").select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean",
        "std",
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )
