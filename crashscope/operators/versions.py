"""What changed between two versions of a record table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changes_by_group(before: DataFrame, after: DataFrame, columns: Sequence[str], groups: Sequence[str], key: str = "id") -> DataFrame:
    """Per group, the records before and after, and how many arrived, departed or were revised.

    Each version has one row per `key`. A record that changes its group departs from one and arrives in the
    other; one that stays is revised if any of `columns` differs (null equals null, NaN equals NaN). So
    after = before + arrived - departed. A null group column forms a group of its own, and groups without
    changes appear too.

    Only keys, groups and two 64-bit digests of the columns are joined, not the records.
    """
    # A hash skips nulls, so flags for them go in too; else a value that moves to an empty column next to it leaves no trace.
    content = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    state = F.struct(F.struct(*groups).alias("group"), F.xxhash64(*content).alias("a"), F.xxhash64(F.lit(1), *content).alias("b"))
    old, new = before.select(key, state.alias("old")), after.select(key, state.alias("new"))
    both = old.join(new, key, "full").withColumn("stays", F.col("old.group").eqNullSafe(F.col("new.group")))
    count = lambda condition: condition.cast("long")
    no = F.lit(0).cast("long")
    was, now, stays = F.col("old").isNotNull(), F.col("new").isNotNull(), F.col("stays")
    entry = lambda group, *counts: F.struct(group.alias("group"), *[c.alias(n) for c, n in zip(counts, ("before", "after", "arrived", "departed", "revised"))])
    seen = F.array(
        F.when(was, entry(F.col("old.group"), count(was), no, no, count(~stays), count(stays & (F.col("old") != F.col("new"))))),
        F.when(now, entry(F.col("new.group"), no, count(now), count(~stays), no, no)),
    )
    totals = [F.sum(f"seen.{n}").alias(n) for n in ("before", "after", "arrived", "departed", "revised")]
    by_group = both.select(F.explode(seen).alias("seen")).where("seen is not null").groupBy("seen.group").agg(*totals)
    return by_group.select("group.*", "before", "after", "arrived", "departed", "revised")
