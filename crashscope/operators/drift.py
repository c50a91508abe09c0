"""How far the values of new deliveries have moved from a base table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashscope.functions.columns import is_missing
from crashscope.session import ensure_checkpoint_dir


def drift_by_column(new: DataFrame, base: DataFrame, columns: dict[str, str], by: str = "file_name") -> DataFrame:
    """Per delivery and column: missing_share, base_missing_share and distance of the present values.

    `columns` maps names to types. For numbers the distance is the largest difference between the shares of
    values up to x, over all x. For text and booleans it is half the summed difference between the shares of
    each value. It lies between 0 (equal distributions) and 1, and is null if either side has no present value.

    Equal values fold into counts first, so a frequent one costs no more than a rare one.
    """
    numbers = [c for c, kind in columns.items() if kind in ("int", "double")]
    others = [c for c in columns if c not in numbers]
    distances = [_greatest_gap(new, base, numbers, by)] if numbers else []
    distances += [_half_difference(new, base, others, by)] if others else []
    distance = distances[0] if len(distances) == 1 else distances[0].unionByName(distances[1])
    here, there = _missing(new, columns, [by]), _missing(base, columns, []).withColumnRenamed("missing_share", "base_missing_share")
    found = here.join(F.broadcast(there), "column_name", "left").join(distance, [by, "column_name"], "left")
    return found.select(by, "column_name", "missing_share", "base_missing_share", "distance")


def _missing(rows: DataFrame, columns: dict[str, str], by: list[str]) -> DataFrame:
    """Share of missing values per column, one row each."""
    shares = [F.avg(F.when(is_missing(c, kind == "double"), 1.0).otherwise(0.0)).alias(c) for c, kind in columns.items()]
    return rows.groupBy(*by).agg(*shares).unpivot(by, list(columns), "column_name", "missing_share")


def _value_counts(rows: DataFrame, columns: Sequence[str], kind: str, by: list[str]) -> DataFrame:
    """(by, column_name, value, n) for all present values."""
    stack = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(kind).alias("value")) for c in columns])
    stacked = rows.select(*by, F.explode(stack).alias("v")).select(*by, "v.*")
    present = F.col("value").isNotNull() if kind == "string" else ~is_missing("value", True)
    return stacked.where(present).groupBy(*by, "column_name", "value").agg(F.count("*").alias("n"))


def _half_difference(new: DataFrame, base: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Half the summed difference of shares. Values that only the base holds add what the others leave of it."""
    there = _value_counts(base, columns, "string", [])
    totals = there.groupBy("column_name").agg(F.sum("n").alias("base_total"))  # a row for each column
    there = there.withColumnRenamed("n", "base_n")
    here = _value_counts(new, columns, "string", [by])
    sizes = here.groupBy(by, "column_name").agg(F.sum("n").alias("total"))  # a row for each delivery and column
    met = here.join(there, ["column_name", "value"], "left").join(sizes, [by, "column_name"]).join(F.broadcast(totals), "column_name")
    share, base_share = F.col("n") / F.col("total"), F.coalesce("base_n", F.lit(0)) / F.col("base_total")
    distance = (F.sum(F.abs(share - base_share)) + 1 - F.sum(base_share)) / 2
    return met.groupBy(by, "column_name").agg(F.least(F.greatest(distance, F.lit(0.0)), F.lit(1.0)).alias("distance"))


def _greatest_gap(new: DataFrame, base: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Greatest difference between two cumulative shares, looked at just before and at each new value.

    Counts of both sides are sorted together into ranges. Sums over whole ranges say where each range
    starts, so every range accumulates on its own and no column has to fit into one task.
    """
    ensure_checkpoint_dir(new.sparkSession)
    counts = _value_counts(new, columns, "double", [by]).unionByName(_value_counts(base, columns, "double", []).withColumn(by, F.lit(None).cast("string")))
    counts = counts.repartitionByRange("column_name", "value").withColumn("range", F.spark_partition_id()).checkpoint()
    sums = counts.groupBy("column_name", by, "range").agg(F.sum("n").alias("in_range"))
    series = Window.partitionBy("column_name", by)
    ahead = F.sum("in_range").over(series.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("in_range")
    sums = sums.select("column_name", by, "range", ahead.alias("ahead"), F.sum("in_range").over(series).alias("total"))
    # A range that only new values reach starts for the base where its earlier ranges ended.
    ranges = counts.select("column_name", "range").distinct()
    base_sums = counts.where(F.col(by).isNull()).groupBy("column_name", "range").agg(F.sum("n").alias("base_in_range"))
    before = Window.partitionBy("column_name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.join(base_sums, ["column_name", "range"], "left").withColumn("base_ahead", F.coalesce(F.sum("base_in_range").over(before), F.lit(0)))
    starts = starts.withColumn("base_total", F.coalesce(F.sum("base_in_range").over(Window.partitionBy("column_name")), F.lit(0)))
    up_to = lambda *keys: Window.partitionBy(*keys, "range").orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    at_value = Window.partitionBy("column_name", "range", "value")
    base_n = F.when(F.col(by).isNull(), F.col("n")).otherwise(0)
    placed = counts.select(
        "column_name", by, "range", "value", "n", F.sum(base_n).over(up_to("column_name")).alias("base_to"), F.sum(base_n).over(at_value).alias("base_at"),
        F.sum("n").over(up_to("column_name", by)).alias("to"),
    ).where(F.col(by).isNotNull())
    placed = placed.join(sums, ["column_name", by, "range"]).join(starts, ["column_name", "range"]).where("base_total > 0")
    share = lambda count: (F.col("ahead") + count) / F.col("total")
    base_share = lambda count: (F.col("base_ahead") + count) / F.col("base_total")
    at, just_before = F.abs(share(F.col("to")) - base_share(F.col("base_to"))), F.abs(share(F.col("to") - F.col("n")) - base_share(F.col("base_to") - F.col("base_at")))
    return placed.groupBy(by, "column_name").agg(F.max(F.greatest(at, just_before)).alias("distance"))
