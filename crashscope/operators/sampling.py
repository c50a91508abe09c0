"""Seeded samples of exactly n rows that do not depend on partitioning.

Each row gets a 53-bit hash of (seed, key), so the same seed and input pick
the same rows on any cluster layout. The n smallest hashes are taken by
finding the n-th smallest hash with the distributed rank search and then
filtering, so no task ever gathers n rows from every partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashscope.operators.quantiles import values_at_ranks

HASH_BITS = 0x1FFFFFFFFFFFFF  # 53 bits: exactly representable as a double


def seeded_hash(seed: int, *cols) -> F.Column:
    """A uniform 53-bit hash of the seed and key columns, as a double."""
    return F.xxhash64(F.lit(seed), *cols).bitwiseAND(F.lit(HASH_BITS)).cast("double")


def smallest_by_hash(df: DataFrame, n: int, u: str, key: str, group: str | None = None,
                     quotas: dict | None = None) -> DataFrame:
    """Rows with the n smallest values of `u` (ties broken by `key`), per group if given.

    With `group`, `quotas` maps each group value to how many rows it keeps.
    Returns the chosen rows.
    """
    g = group or "_g"
    scored = df if group else df.withColumn("_g", F.lit(0))
    stats = scored.groupBy(g).agg(F.count(F.lit(1)).alias("c"), F.min(u).alias("lo"), F.max(u).alias("hi")).collect()
    wanted = {}
    for r in stats:
        q = (quotas or {}).get(r[g], 0) if group else n
        q = min(q, r["c"])
        if q > 0:
            wanted[r[g]] = (r["c"], r["lo"], r["hi"], [q - 1])
    if not wanted:
        return df.limit(0)
    cut = values_at_ranks(scored.select(g, u), g, u, wanted)
    spark = df.sparkSession
    gtype = scored.schema[g].dataType.simpleString()
    cuts = spark.createDataFrame(
        [(k, float(cut[(k, v[3][0])]), v[3][0] + 1) for k, v in wanted.items()],
        f"{g} {gtype}, _cut double, _take long",
    )
    joined = scored.join(F.broadcast(cuts), g)
    below = joined.where(F.col(u) < F.col("_cut"))
    at = joined.where(F.col(u) == F.col("_cut"))
    n_below = below.groupBy(g).agg(F.count(F.lit(1)).alias("_below"))
    w = Window.partitionBy(g).orderBy(key)
    ties = (
        at.join(F.broadcast(n_below), g, "left")
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= F.col("_take") - F.coalesce("_below", F.lit(0)))
    )
    cols = df.columns
    return below.select(*cols).unionByName(ties.select(*cols))


def smallest_limits(df: DataFrame, u: str, key: str, group: str, quotas: dict) -> dict:
    """The (value of `u`, key) up to which each group holds as many rows as its quota, in order of both.

    Rows can then be chosen where they are, without a join. `key` must be unique, so that only the few
    keys that share one hash ever meet at a limit. Groups without a quota are left out.
    """
    wanted = {}
    for r in df.groupBy(group).agg(F.count("*").alias("n"), F.min(u).alias("lo"), F.max(u).alias("hi")).collect():
        if quota := min(quotas.get(r[group], 0), r["n"]):
            wanted[r[group]] = (r["n"], r["lo"], r["hi"], [quota - 1])
    if not wanted:
        return {}
    cuts = {g: value for (g, _), value in values_at_ranks(df.select(group, u), group, u, wanted).items()}
    below = [F.count_if((F.col(group) == g) & (F.col(u) < cut)) for g, cut in cuts.items()]
    at = [F.sort_array(F.collect_list(F.when((F.col(group) == g) & (F.col(u) == cut), F.col(key)))) for g, cut in cuts.items()]
    found = df.agg(*below, *at).first()
    return {g: (cut, found[len(cuts) + i][wanted[g][3][0] - found[i]]) for i, (g, cut) in enumerate(cuts.items())}


def seeded_sample(df: DataFrame, n: int, seed: int, key: str = "id") -> DataFrame:
    """Exactly min(n, rows) rows, each row equally likely, repeatable for a seed.

    `key` must be unique per row.
    """
    scored = df.withColumn("_u", seeded_hash(seed, F.col(key)))
    return smallest_by_hash(scored, n, "_u", key).drop("_u")
