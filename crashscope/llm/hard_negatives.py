"""Mine hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Scores are exact inner products of whole numbers, computed by Kronecker packing: one very wide integer holds
the same component of a whole block of rows, each in a field of its own. Every component is raised by the
block's smallest, so that no field is negative, and fields are wide enough for any sum, so that none spills
into the next. An anchor then scores the block with a single multiplication for each of its components.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import mul

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from crashscope.llm.shared import holds_numbers, stored

LONG = np.iinfo(np.int64)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5, percent: int = 80, scale: float = 256.0,
    tile: int = 8192, anchor_tile: int = 2048,
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that don't beat the positive.

    Components count as floor(scale * x). An anchor's positives are the `positives` other rows of its label with
    the highest scores. Its negatives for one of them are the `negatives` rows of other labels with the highest
    scores between `percent` per cent of the positive's score and that score itself, both included. Ties go to
    the smaller vec_id. Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    `is_anchor` is an SQL condition on vec_id. Rows take no part if vec_id or label is null, or if the vector is
    null, empty, or holds null or non-finite components. A repeated vec_id counts once, with its smallest label
    and vector. Vectors of different lengths never meet. Components and scores beyond a long count as its limit.
    Anchors without positives or negatives, and empty tables, give no rows.
    """
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * F.lit(scale)).cast("long"))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & holds_numbers("embedding"))
    usable = usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct("label", whole.alias("x"))).alias("row"))
    usable = stored(usable.select("vec_id", "row.label", "row.x", F.size("row.x").alias("width")), "usable-vectors")
    anchors = usable.where(is_anchor)
    tiles, anchor_tiles = usable.count() // tile + 1, anchors.count() // anchor_tile + 1

    def deal(asking: DataFrame, *keys: str) -> tuple:
        """Every block of anchors beside every block of rows."""
        place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
        every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        rows = usable.withColumn("tile", place(tiles)).withColumn("anchor_tile", every(anchor_tiles))
        asking = asking.withColumn("anchor_tile", place(anchor_tiles)).withColumn("tile", every(tiles))
        return asking.groupBy("width", "tile", "anchor_tile", *keys), rows.groupBy("width", "tile", "anchor_tile", *keys)

    def nearest(asking: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for anchor, ids, scores in scored(asking, rows):
            best = highest(scores, ids, positives, ids != anchor.vec_id)
            found.append(pd.DataFrame({"anchor_id": anchor.vec_id, "positive_id": ids[best], "positive_score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame(columns=["anchor_id", "positive_id", "positive_score"], dtype="int64")

    asking, rows = deal(anchors, "label")
    near = asking.cogroup(rows).applyInPandas(nearest, "anchor_id long, positive_id long, positive_score long")
    near = _best(near, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank")
    pairs = near.groupBy("anchor_id").agg(F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores"))
    asking = stored(anchors.join(pairs, anchors["vec_id"] == pairs["anchor_id"]).drop("anchor_id"), "anchors")

    def hardest(asking: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found, labels = [], rows["label"].to_numpy()
        for anchor, ids, scores in scored(asking, rows):
            least = min(-(-percent * int(p) // 100) for p in anchor.positive_scores)
            likely = np.flatnonzero((labels != anchor.label) & (scores >= max(least, LONG.min)) & (scores <= max(anchor.positive_scores)))
            for positive, limit in zip(anchor.positive_ids, anchor.positive_scores):
                inside = [-(-percent * int(limit) // 100) <= s <= limit for s in scores[likely].tolist()]
                best = likely[highest(scores[likely], ids[likely], negatives, np.array(inside, bool))]
                found.append(pd.DataFrame({
                    "anchor_id": anchor.vec_id, "positive_id": positive, "negative_id": ids[best], "positive_score": limit, "negative_score": scores[best],
                }))
        columns = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        return pd.concat(found) if found else pd.DataFrame(columns=columns, dtype="int64")

    asking, rows = deal(asking)
    hard = asking.cogroup(rows).applyInPandas(hardest, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    hard = _best(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _best(found: DataFrame, of: list[str], score: str, name: str, most: int) -> DataFrame:
    order = Window.partitionBy(*of).orderBy(F.desc(score), name)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def highest(scores: np.ndarray, ids: np.ndarray, most: int, allowed: np.ndarray) -> np.ndarray:
    """Places of the `most` highest allowed scores, best first; ties go to the smaller id."""
    places = np.flatnonzero(allowed)
    if len(places) > most:
        least = np.partition(scores[places], len(places) - most)[len(places) - most]
        places = places[scores[places] >= least]
    return places[np.lexsort((ids[places], ~scores[places]))][:most]


def scored(asking: pd.DataFrame, rows: pd.DataFrame) -> Iterator[tuple]:
    """Each anchor with the ids and scores of all rows of a block."""
    if len(asking) and len(rows):
        ids, anchors = rows["vec_id"].to_numpy(), np.stack(asking["x"].to_numpy())
        for anchor, scores in zip(asking.itertuples(), packed_products(anchors, np.stack(rows["x"].to_numpy()))):
            yield anchor, ids, scores


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """For each anchor its exact inner products with all rows; both are arrays of longs."""
    count, width = rows.shape
    low_anchor, low_row = int(anchors.min()), int(rows.min())
    raised = rows.astype(np.uint64) - np.uint64(low_row % 2**64)  # wraps round to the right difference
    largest = lambda low, x: abs(low) + int(x.max()) - low
    most = width * largest(low_anchor, anchors) * largest(low_row, rows)
    size = 4 if most < 2**31 else 8 if most < 2**62 else most.bit_length() // 8 + 1
    fields = np.zeros((width, count, size), np.uint8)
    fields[:, :, : min(size, 8)] = np.ascontiguousarray(raised.T).astype("<u8").view(np.uint8).reshape(width, count, 8)[:, :, :size]
    packed = [int.from_bytes(field.tobytes(), "little") for field in fields]
    exact = np.int64 if size <= 8 else object
    row_sums = raised.astype(exact).sum(axis=1)
    for anchor in anchors.tolist():
        anchor = [component - low_anchor for component in anchor]
        data = sum(map(mul, anchor, packed)).to_bytes(count * size, "little")
        if size <= 8:
            products = np.frombuffer(data, f"<u{size}").astype(np.int64)
        else:
            products = np.array([int.from_bytes(data[i : i + size], "little") for i in range(0, len(data), size)], dtype=object)
        products = products + row_sums * low_anchor + (sum(anchor) * low_row + width * low_anchor * low_row)
        yield products if size <= 8 else np.clip(products, int(LONG.min), int(LONG.max)).astype(np.int64)
