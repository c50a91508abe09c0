"""Model inputs: feature matrix, label encoding, exact stratified split and scaling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashscope.operators.sampling import seeded_hash, smallest_limits
from crashscope.schema import FEATURE_COLUMNS, ROAD_FLAGS
from crashscope.sources.sinks import saved_step


def complete_rows(enriched: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Enriched rows whose severity and every feature are present."""
    cond = F.col("severity").isNotNull()
    for c in features:
        cond = cond & F.col(c).isNotNull()
    return enriched.where(cond)


def label_codes(df: DataFrame, column: str) -> dict[str, int]:
    """Sorted distinct values of a text column mapped to 0..k-1 (code-point order).

    The distinct set of a categorical column is its domain, small by nature.
    """
    values = [r[0] for r in df.select(column).distinct().collect()]
    return {v: i for i, v in enumerate(sorted(values))}


def encode(column: str, codes: dict[str, int]) -> F.Column:
    mapping = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(float(v)))])
    return mapping[F.col(column)]


def model_features(codes: dict[str, int]) -> list[F.Column]:
    """The 22 model features of an enriched record as doubles; a value without a code is null."""
    special = {c: F.when(F.col(c), 1.0).when(~F.col(c), 0.0) for c in ROAD_FLAGS} | {"sunrise_sunset": encode("sunrise_sunset", codes)}
    return [special.get(c, F.col(c).cast("double")).alias(c) for c in FEATURE_COLUMNS]


def feature_matrix(enriched: DataFrame, with_key: bool = True) -> tuple[DataFrame, dict[str, int]]:
    """The 22 model features as doubles, label = severity - 1, and a stable row key.

    The row key hashes every column of the enriched row; enriched rows are
    distinct, so rows that coincide on the features still keep separate keys.
    Returns the matrix and the day/night code map. The columns it needs are saved first, since splitting
    and fitting go over the rows many times, and each time would clean and de-duplicate the records anew.
    """
    key = [F.xxhash64(*[F.col(c) for c in enriched.columns]).alias("row_key")] if with_key else []
    kept = saved_step(complete_rows(enriched).select(*key, *FEATURE_COLUMNS, "severity"), "model-rows")
    codes = label_codes(kept, "sunrise_sunset")
    out = kept.select(*(["row_key"] if with_key else []), *model_features(codes), (F.col("severity") - 1).cast("int").alias("label"))
    return out, codes


def split_quotas(class_sizes: dict[int, int], test_share: float = 0.2) -> dict[int, int]:
    """Exact per-class test quotas: ceil(share * n) in total, shared by largest remainder, ties to the lower label."""
    n = sum(class_sizes.values())
    if n == 0:
        return {}
    test = math.ceil(test_share * n - 1e-12)
    base = {c: (s * test) // n for c, s in class_sizes.items()}
    rem = {c: (s * test) % n for c, s in class_sizes.items()}
    missing = test - sum(base.values())
    for c in sorted(class_sizes, key=lambda c: (-rem[c], c))[:missing]:
        base[c] += 1
    return base


def stratified_split(matrix: DataFrame, seed: int = 42, test_share: float = 0.2,
                     label: str = "label", key: str = "row_key") -> DataFrame:
    """Mark every row 'test' or 'train' with exact per-class test quotas.

    Within a class the test rows are those with the smallest seeded hash of
    the row key, found by the distributed rank search, so the split repeats
    on any partitioning, no class is gathered into one task, and no row moves.
    """
    sizes = {r[label]: r["n"] for r in matrix.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = split_quotas(sizes, test_share)
    u = seeded_hash(seed, F.col(key))
    limits = smallest_limits(matrix.select(key, label, u.alias("_u")), "_u", key, label, quotas)
    test = F.lit(False)
    for value, (cut, last) in limits.items():
        test = test | ((F.col(label) == value) & ((u < cut) | ((u == cut) & (F.col(key) <= last))))
    return matrix.select(*matrix.columns, F.when(test, "test").otherwise("train").alias("split"))


def scaling_stats(df: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> list[tuple]:
    """(ordinal, feature, mean, population std, scale) per feature; scale is std, or 1.0 when std is 0."""
    aggs = []
    for c in features:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = df.agg(*aggs).collect()[0]
    out = []
    for i, c in enumerate(features):
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        out.append((i + 1, c, m, s, 1.0 if not s else s))
    return out


def apply_scaling(df: DataFrame, stats: list[tuple]) -> DataFrame:
    return df.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(scale) for _, c, m, _, scale in stats})
