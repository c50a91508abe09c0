"""Deal records into shards of near equal bytes by sampled splitters."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from crashscope.llm.shared import stored


def shard_by_bytes(documents: DataFrame, shards: int = 16, ranges: int = 2048, samples: int = 16384) -> DataFrame:
    """Shard and slot of every document, with about equal bytes in each shard.

    Records are range-partitioned by a hash of their text. About `samples` keys, drawn with a chance
    in proportion to the record's size, give the splitters of about `ranges` key ranges. A key that
    alone fills a range becomes a range of its own, and ranges above twice the mean are subdivided:
    by text, so that equal texts stay together, or by document where one text is the overfull range.
    The exact bytes of the ranges then decide which neighbours form a shard.

    Columns: doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard (from 0) and slot
    (gapless from 0 in each shard). A null text counts as empty. Only splitters and range totals,
    both bounded by the parameters, reach the driver or are broadcast.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = stored(
        documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key")),
        "shard-keys",
    )
    total = keyed.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    draw = F.pmod(F.xxhash64(F.lit(5), "doc_id", "key"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    drawn = np.sort([row.key for row in keyed.where(draw < samples * F.col("size") / max(total, 1)).select("key").collect()]).astype(np.int64)
    splitters = _splitters(drawn, ranges)

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy(), side="right").astype(np.int32))

    ranged = keyed.withColumn("range", range_of("key"))
    per_range = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.min("key").alias("low"), F.max("key").alias("high"))
    mean = max(total, 1) / ranges
    overfull = per_range.where(F.col("bytes") > 2 * mean).select(
        "range", F.ceil(F.col("bytes") / mean).alias("pieces"), (F.col("low") == F.col("high")).alias("one_text")
    )
    finer = F.pmod(F.when(F.col("one_text"), F.xxhash64("doc_id")).otherwise(F.xxhash64("key")), F.col("pieces"))
    celled = ranged.join(F.broadcast(overfull), "range", "left").withColumn("piece", F.coalesce(finer, F.lit(0)))
    cells = celled.groupBy("range", "piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    order = Window.orderBy("range", "piece").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.coalesce(F.sum("bytes").over(order), F.lit(0)) + F.col("bytes") / 2
    cells = cells.withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / max(total, 1))).cast("int"))
    inside = Window.partitionBy("shard").orderBy("range", "piece").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("range", "piece", "shard", F.coalesce(F.sum("rows").over(inside), F.lit(0)).alias("first_slot"))
    place = F.row_number().over(Window.partitionBy("range", "piece").orderBy("key", "doc_id", "size"))
    return celled.join(F.broadcast(cells), ["range", "piece"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + place - 1).cast("long").alias("slot")
    )


def _splitters(drawn: np.ndarray, ranges: int) -> np.ndarray:
    """Quantiles of the sorted sample; a key met by several quantiles is fenced off from its neighbours."""
    if not len(drawn):
        return np.zeros(0, np.int64)
    cuts, met = np.unique(drawn[np.arange(1, ranges) * len(drawn) // ranges], return_counts=True)
    heavy = cuts[(met > 1) & (cuts < np.iinfo(np.int64).max)]
    return np.unique(np.concatenate([cuts, heavy + 1]))
