"""Exact top-k inner-product search with block-at-a-time pruning."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

NONE = np.iinfo(np.int64).max
#: The greatest double below a long's limit; larger components and scores count as this.
LIMIT = float(2**63 - 1024)


def top_inner_products(
    vectors: DataFrame, is_query: str, k: int = 5, scale: float = 256.0, tile: int = 8192, query_tile: int = 4096, block: int = 256
) -> DataFrame:
    """The k highest integer inner products of every query row with all other rows.

    Components are turned into floor(scale * x). Queries and candidates are dealt into tiles; one task
    scores one pair of tiles, so neither side is ever whole in one place. In a tile, candidates form
    blocks that keep each dimension's extreme values. A query visits blocks by falling upper bound and
    stops once no bound reaches its k-th score; equal bounds are still scored, so ties are exact.

    `is_query` is an SQL condition on vec_id. Columns: query_id, rank (from 1), vec_id, score; ties go to
    the smaller vec_id. Vectors that are null, or hold null or non-finite components, take no part; a
    repeated vec_id counts once, with its smallest vector; vectors of other lengths are not compared.
    Components and scores beyond a long's limits count as the limit.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = usable.where(F.col("vec_id").isNotNull() & finite).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    usable = usable.withColumn("dim", F.size("embedding"))
    counts = usable.agg(F.count("*").alias("rows"), F.count_if(F.expr(is_query)).alias("queries")).first()
    tiles, query_tiles = -(-counts.rows // tile) or 1, -(-counts.queries // query_tile) or 1
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = ("vec_id", "embedding", "dim")
    candidates = usable.select(*rows, F.lit(False).alias("asks"), place(tiles).alias("tile")).withColumn("query_tile", every(query_tiles))
    queries = usable.where(is_query).select(*rows, F.lit(True).alias("asks"), place(query_tiles).alias("query_tile")).withColumn("tile", every(tiles))
    pairs = candidates.unionByName(queries).groupBy("dim", "tile", "query_tile")

    def search(part: pd.DataFrame) -> pd.DataFrame:
        grid = np.clip(np.floor(scale * np.stack(part["embedding"].to_numpy())), -LIMIT, LIMIT)
        ids, asks = part["vec_id"].to_numpy(), part["asks"].to_numpy()
        scores, found = best_in_blocks(grid[asks], ids[asks], grid[~asks], ids[~asks], k, block)
        out = pd.DataFrame({"query_id": np.repeat(ids[asks], k), "vec_id": found.ravel(), "score": np.clip(scores.ravel(), -LIMIT, LIMIT)})
        return out[out["vec_id"] != NONE].astype("int64")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = pairs.applyInPandas(search, "query_id long, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best_in_blocks(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's k best rows, best first; unused places hold -inf and NONE."""
    top, found = np.full((len(queries), k), -np.inf), np.full((len(queries), k), NONE)
    if not len(queries) or not len(rows):
        return top, found
    pivots = rows[np.argsort(ids)[:: max(1, len(rows) // 32)]]
    order = np.lexsort((ids, np.argmax(rows @ pivots.T, axis=1)))  # neighbours share blocks, which tightens the bounds
    rows, ids = rows[order], ids[order]
    starts = np.arange(0, len(rows), block)
    high, low = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    visits = np.argsort(-bounds, axis=1)
    for turn in range(len(starts)):
        at = visits[:, turn]
        alive = bounds[np.arange(len(queries)), at] >= top[:, -1]
        if not alive.any():
            break
        for b in np.unique(at[alive]):
            who = np.flatnonzero(alive & (at == b))
            part = slice(starts[b], starts[b] + block)
            score = np.where(ids[part] == query_ids[who, None], -np.inf, queries[who] @ rows[part].T)
            score = np.concatenate([top[who], score], axis=1)
            label = np.concatenate([found[who], np.broadcast_to(ids[part], (len(who), len(ids[part])))], axis=1)
            label = np.where(np.isneginf(score), NONE, label)
            best = np.lexsort((label, -score), axis=1)[:, :k]
            top[who], found[who] = np.take_along_axis(score, best, 1), np.take_along_axis(label, best, 1)
    return top, found
