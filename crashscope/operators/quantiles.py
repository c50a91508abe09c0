"""Exact quantiles without gathering a column into one task.

Spark's exact `percentile` keeps every distinct value of a group in one
aggregation buffer and merges them in a single task, which cannot hold a
high-cardinality column (coordinates, say) at scale. This operator finds
the value at a given rank by narrowing a value range instead: each pass is
one distributed aggregation that counts the values of the current range per
bucket, and the driver keeps only the bucket holding the wanted rank.
Only per-bucket counts ever reach the driver: at most
`series x targets x buckets` small rows per pass.

A pass narrows the range to the observed minimum and maximum of one bucket,
so a heavy value (a third of all rows equal, say) resolves at once: its
bucket has minimum equal to maximum.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _series_stats(df: DataFrame, key: str, value: str) -> list:
    return (
        df.groupBy(key)
        .agg(F.count(value).alias("n"), F.min(value).alias("lo"), F.max(value).alias("hi"))
        .collect()
    )


def values_at_ranks(
    df: DataFrame,
    key: str,
    value: str,
    ranks: dict,
    buckets: int = 1024,
) -> dict:
    """Exact value at each 0-based rank of each series.

    `df` holds one row per value (nulls and NaN already removed), `key` names
    the series. `ranks` maps a key to (n, lo, hi, list of ranks). Returns
    {(key, rank): value}.
    """
    spark = df.sparkSession
    state = {}
    for k, (n, lo, hi, rank_list) in ranks.items():
        for r in rank_list:
            tid = (k, r)
            if lo == hi:
                state[tid] = {"done": True, "value": lo}
            else:
                state[tid] = {"done": False, "rank": r, "lo": lo, "hi": hi, "halve": False}
    key_type = df.schema[key].dataType
    schema = T.StructType(
        [
            T.StructField(key, key_type, True),
            T.StructField("_tid", T.IntegerType(), False),
            T.StructField("_lo", T.DoubleType(), False),
            T.StructField("_hi", T.DoubleType(), False),
            T.StructField("_halve", T.BooleanType(), False),
        ]
    )
    while True:
        open_targets = [(tid, s) for tid, s in state.items() if not s["done"]]
        if not open_targets:
            break
        rows = [(tid[0], i, float(s["lo"]), float(s["hi"]), s["halve"]) for i, (tid, s) in enumerate(open_targets)]
        targets = spark.createDataFrame(rows, schema)
        v = F.col(value).cast("double")
        lo, hi = F.col("_lo"), F.col("_hi")
        width = hi - lo
        scaled = F.floor((v - lo) / width * F.lit(float(buckets)))
        bucket = (
            F.when(
                F.col("_halve") | F.isnan(width) | (width == float("inf")),
                F.when(v <= lo / 2 + hi / 2, F.lit(0)).otherwise(F.lit(1)),
            )
            .otherwise(F.greatest(F.lit(0), F.least(scaled, F.lit(buckets - 1))))
            .cast("int")
        )
        counted = (
            df.select(key, value)
            .join(F.broadcast(targets), df[key].eqNullSafe(targets[key]))
            .where(v.between(lo, hi))
            .groupBy("_tid", bucket.alias("_bucket"))
            .agg(F.count(F.lit(1)).alias("c"), F.min(v).alias("bmin"), F.max(v).alias("bmax"))
            .collect()
        )
        per_target: dict[int, list] = {}
        for row in counted:
            per_target.setdefault(row["_tid"], []).append(row)
        for i, (tid, s) in enumerate(open_targets):
            seen = 0
            total = sum(r["c"] for r in per_target.get(i, []))
            for row in sorted(per_target.get(i, []), key=lambda r: r["_bucket"]):
                if seen + row["c"] > s["rank"]:
                    if row["bmin"] == row["bmax"]:
                        state[tid] = {"done": True, "value": row["bmin"]}
                    else:
                        narrowed = not (row["c"] == total and row["bmin"] == s["lo"] and row["bmax"] == s["hi"])
                        state[tid] = {
                            "done": False,
                            "rank": s["rank"] - seen,
                            "lo": row["bmin"],
                            "hi": row["bmax"],
                            "halve": not narrowed,
                        }
                    break
                seen += row["c"]
            else:
                raise RuntimeError(f"rank {s['rank']} not found in series {tid[0]!r}")
    return {tid: s["value"] for tid, s in state.items()}


def exact_percentiles(
    df: DataFrame,
    key: str,
    value: str,
    probs: Sequence[float],
) -> dict:
    """Linearly interpolated percentiles per series, at fractional rank p * (n - 1).

    Returns {key: (n, [value per prob])}; a series with no values gets None for each prob.
    """
    stats = _series_stats(df, key, value)
    plan = {}
    positions = {}
    for row in stats:
        n = row["n"]
        if n == 0:
            continue
        pos = [p * (n - 1) for p in probs]
        ranks = sorted({math.floor(x) for x in pos} | {math.ceil(x) for x in pos})
        plan[row[key]] = (n, row["lo"], row["hi"], ranks)
        positions[row[key]] = pos
    found = values_at_ranks(df, key, value, plan) if plan else {}
    out = {}
    for row in stats:
        k, n = row[key], row["n"]
        if n == 0:
            out[k] = (0, [None] * len(probs))
            continue
        vals = []
        for x in positions[k]:
            a, b = found[(k, math.floor(x))], found[(k, math.ceil(x))]
            frac = x - math.floor(x)
            vals.append(a if frac == 0 or a == b else a + frac * (b - a))
        out[k] = (n, vals)
    return out


def long_values(df: DataFrame, columns: Sequence[str], key: str = "column_name", value: str = "value") -> DataFrame:
    """Unpivot numeric columns to (column name, value), dropping null and NaN values."""
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias(key), F.col(c).cast("double").alias(value)) for c in columns])
        ).alias("_kv")
    ).select(f"_kv.{key}", f"_kv.{value}")
    return stacked.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each numeric column over its non-null, non-NaN values."""
    res = exact_percentiles(long_values(df, columns), "column_name", "value", [0.5])
    return {c: res.get(c, (0, [None]))[1][0] for c in columns}
