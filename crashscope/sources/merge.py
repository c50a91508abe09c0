"""Applying delivered corrections and withdrawals to accident records.

Per id, the update with the greatest update_id decides: an upsert gives its
record, a delete removes the id. The latest update per id is a `max_by`
aggregation, which combines partially inside each task, so an id with very
many updates never gathers them in one task. Applying the same updates
again yields the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashscope.schema import ACCIDENT_COLUMNS


def latest_updates(updates: DataFrame) -> DataFrame:
    """One row per id: the action and record of its update with the greatest update_id."""
    payload = ["update_id", "action", *ACCIDENT_COLUMNS]
    best = updates.groupBy("id").agg(F.max_by(F.struct(*payload), F.col("update_id")).alias("u"))
    return best.select(*[F.col(f"u.{c}").alias(c) for c in payload])


def apply_updates(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Current record per id: ids without updates keep their base row; latest upserts replace or add; deletes remove."""
    latest = latest_updates(updates)
    kept = base.dropDuplicates(["id"]).join(latest.select("id"), "id", "left_anti")
    upserts = latest.where(F.col("action") == "upsert").select(*ACCIDENT_COLUMNS)
    return kept.select(*ACCIDENT_COLUMNS).unionByName(upserts)
