"""Cleaning of raw accident records.

The order matters and follows the analysis: parse times, drop unused
columns, fill numeric gaps with exact medians and text/flag gaps with modes
(fill values are fitted on every row, repeats and out-of-box rows
included), optionally keep the lower-48 box, then de-duplicate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashscope.functions.columns import lenient_timestamp, nan_to_null
from crashscope.operators.quantiles import column_medians, long_values
from crashscope.schema import LOWER48_LAT, LOWER48_LNG, UNUSED_COLUMNS


def parse_times(df: DataFrame, columns: Sequence[str] = ("start_time", "end_time", "weather_timestamp")) -> DataFrame:
    """Turn time text columns into timestamps without zone; junk becomes null."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: lenient_timestamp(c) for c in present})


def drop_unused(df: DataFrame, columns: Sequence[str] = UNUSED_COLUMNS) -> DataFrame:
    """Drop the columns the analysis never uses, ignoring absent ones."""
    return df.drop(*[c for c in columns if c in df.columns])


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema if isinstance(f.dataType, (T.DoubleType, T.FloatType, T.IntegerType, T.LongType))]


def median_fill_values(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact median per column over non-null, non-NaN values (None when a column has none)."""
    return column_medians(df, columns)


def fill_with(df: DataFrame, values: dict[str, float | None], as_double: bool = True) -> DataFrame:
    """Replace null and NaN with the given per-column value; a None value leaves the column's gaps."""
    out = {}
    for c, v in values.items():
        base = nan_to_null(F.col(c).cast("double")) if as_double else F.col(c)
        out[c] = base if v is None else F.coalesce(base, F.lit(float(v)))
    return df.withColumns(out)


def string_modes(df: DataFrame, columns: Sequence[str], empty_fill: str | None = "Unknown") -> dict[str, str | None]:
    """Most frequent non-null value per text column; ties go to the smallest by code point.

    One pass: the columns are stacked to (column, value), counted with
    map-side combining (so a heavy value costs one partial count per task),
    and reduced to one row per column.
    """
    if not columns:
        return {}
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("string").alias("v")) for c in columns])).alias("kv")
    ).select("kv.k", "kv.v")
    counts = stacked.where(F.col("v").isNotNull()).groupBy("k", "v").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("k").agg(F.min_by("v", F.struct((-F.col("n")).alias("neg"), F.col("v"))).alias("mode")).collect()
    found = {r["k"]: r["mode"] for r in best}
    return {c: found.get(c, empty_fill) for c in columns}


def boolean_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, bool | None]:
    """Most frequent non-null flag value per column; a tie goes to false; no values gives None."""
    if not columns:
        return {}
    aggs = []
    for c in columns:
        aggs.append(F.count_if(F.col(c)).alias(f"{c}__t"))
        aggs.append(F.count_if(~F.col(c)).alias(f"{c}__f"))
    row = df.agg(*aggs).collect()[0]
    out = {}
    for c in columns:
        t, f = row[f"{c}__t"], row[f"{c}__f"]
        out[c] = None if t + f == 0 else bool(t > f)
    return out


def fill_modes(df: DataFrame, strings: dict, flags: dict) -> DataFrame:
    out = {}
    for c, v in strings.items():
        out[c] = F.coalesce(F.col(c), F.lit(v)) if v is not None else F.col(c)
    for c, v in flags.items():
        out[c] = F.coalesce(F.col(c), F.lit(v)) if v is not None else F.col(c)
    return df.withColumns(out) if out else df


def bounding_box(df: DataFrame, lat: str = "start_lat", lng: str = "start_lng",
                 lat_range=LOWER48_LAT, lng_range=LOWER48_LNG) -> DataFrame:
    """Keep rows whose point lies in the box, limits inclusive; null or NaN fails."""
    la, ln = F.col(lat), F.col(lng)
    return df.where(
        ~F.isnan(la) & ~F.isnan(ln) & la.between(*lat_range) & ln.between(*lng_range)
    )


def complete_cases(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where every listed column is present (for doubles: neither null nor NaN)."""
    cond = F.lit(True)
    for c in columns:
        col = F.col(c)
        present = col.isNotNull()
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            present = present & ~F.isnan(col)
        cond = cond & present
    return df.where(cond)


def duplicate_groups(df: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per group of records equal in every column but the id: smallest id and copy count.

    Grouping treats null as equal to null and NaN as equal to NaN; partial
    aggregation folds repeated rows inside each task before the shuffle.
    """
    keys = [c for c in df.columns if c != id_col]
    return df.groupBy(*keys).agg(F.min(id_col).alias(id_col), F.count(F.lit(1)).alias("copies")).select(id_col, "copies")


def clean_accidents(
    raw: DataFrame,
    bbox: bool = False,
    median_exclude: Sequence[str] = (),
) -> DataFrame:
    """Parse, drop, impute and de-duplicate raw accident records.

    Severity is filled like the doubles, then truncated back to an integer.
    With `bbox`, rows outside the lower-48 box go after the fills and before
    de-duplication, so fill values still see every row.
    """
    df = drop_unused(parse_times(raw))
    doubles = [f.name for f in df.schema if isinstance(f.dataType, T.DoubleType) and f.name not in median_exclude]
    numeric = (["severity"] if "severity" in df.columns and "severity" not in median_exclude else []) + doubles
    strings = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    flags = [f.name for f in df.schema if isinstance(f.dataType, T.BooleanType)]

    medians = median_fill_values(df, numeric)
    filled = fill_with(df, medians)
    if "severity" in medians:
        filled = filled.withColumn("severity", F.col("severity").cast("int"))
    filled = fill_modes(filled, string_modes(df, strings), boolean_modes(df, flags))
    filled = filled.select(*df.columns)
    if bbox:
        filled = bounding_box(filled)
    return filled.dropDuplicates()
