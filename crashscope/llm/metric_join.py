"""Link all pairs of embeddings whose cosine reaches a threshold, by an exact range join in metric space.

Vectors of length 1 have a cosine of c or more exactly if they lie within r = sqrt(2 - 2c) of each other.

1. Equal vectors with equal labels become one, with a weight.
2. Pivots divide the vectors of a label into cells: each vector is at home with its nearest pivot. It also
   visits every other cell that may hold a partner. By the triangle inequality that cell's pivot is at most
   2r farther away than its own; the distance to the plane halfway between both pivots, at most r, says the
   same and rules out more. So all partners of a vector are at home or visiting where it is at home.
3. Each cell joins on its own, in tiles of bounded size. Vectors within r / 2 of their pivot are partners of
   each other by the triangle inequality, so they are counted without being compared. A large group of near
   copies costs no more than its members that way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from crashscope.llm.jaccard import smallest_reached, stars
from crashscope.llm.shared import holds_numbers, stored

#: Tasks that may share the rows of one frequent vector.
SALTS = 64
#: Distances are this uncertain, so no bound is trusted any closer.
MARGIN = 1e-7
PLACED = "vector long, cell string, home boolean, core boolean, low long, weight long, unit binary"


def link_similar_vectors(
    vectors: DataFrame, cosine: float = 0.93, cell_rows: int = 2048, most_pivots: int = 1024, tile_rows: int = 4096
) -> DataFrame:
    """Per row of `vectors`: vec_id, n_links, component_id (smallest vec_id reached by links) and kept.

    Only rows with equal labels link. `kept` marks the row that stands for its component. Vectors that are
    null, empty or zero, or hold null or non-finite components, link with nothing, and neither do rows without
    a label or vec_id; vectors of different lengths don't link. A repeated row is one more partner for all
    others like it, and shares their component. An empty table gives an empty result.
    """
    double = F.col("embedding").cast("array<double>")
    able = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & holds_numbers("embedding") & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), double.alias("embedding"), able.alias("able"))
    key = F.struct(F.xxhash64("label", "embedding").alias("a"), F.xxhash64(F.lit(1), "embedding", "label").alias("b"))
    rows = rows.select("*", F.when(F.col("able"), key).alias("key"), F.pmod(F.xxhash64("vec_id"), F.lit(SALTS)).alias("salt"))
    shares = stored(
        rows.where("able").groupBy("key", "salt")
        .agg(F.count("*").alias("weight"), F.min("vec_id").alias("low"), F.first("label").alias("label"), F.first("embedding").alias("embedding")),
        "equal-vectors",
    )
    distinct = shares.groupBy("key").agg(
        F.sum("weight").alias("weight"), F.min("low").alias("low"), F.first("label").alias("label"), F.first("embedding").alias("embedding")
    )
    distinct = stored(distinct.withColumn("vector", F.monotonically_increasing_id()), "distinct-vectors")
    pivots = distinct.orderBy("key").limit(min(most_pivots, distinct.count() // cell_rows + 1)).select("label", "embedding").collect()
    reach = math.sqrt(2 - 2 * cosine)
    placed = stored(_placed(distinct, pivots, reach), "cells")
    found = stored(_compared(placed, cosine, tile_rows), "vector-links")
    cores = placed.where("core").groupBy("cell").agg(F.sum("weight").alias("together"), F.min("low").alias("least"))  # a row for each pivot
    inside = placed.where("core").join(F.broadcast(cores), "cell")
    counts = found.where("links is not null").select("vector", "links").union(inside.select("vector", "together"))
    counts = counts.groupBy("vector").agg((F.sum("links") - 1).alias("n_links"))
    links = found.where("high is not null").select("high", "low").union(inside.select("low", "least"))
    links = links.union(shares.join(distinct.select("key", F.col("low").alias("least")), "key").select("low", "least"))
    groups = smallest_reached(links.toDF("high", "low")).select(F.col("high").alias("vec_id"), F.col("low").alias("component"))
    known = shares.select("key", "salt").join(distinct.select("key", "vector", F.col("low").alias("least")).join(counts, "vector"), "key")
    known = known.join(groups.withColumnRenamed("vec_id", "least"), "least", "left").select("key", "salt", "n_links", F.coalesce("component", "least").alias("component"))
    out = rows.select("vec_id", "key", "salt").join(known, ["key", "salt"], "left")
    component = F.coalesce("component", "vec_id")
    return out.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def unit_vectors(rows: list[np.ndarray]) -> np.ndarray:
    """The rows scaled to length 1, without overflow whatever their size."""
    found = np.stack(rows)
    found = found / np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _placed(distinct: DataFrame, pivots: list, reach: float) -> DataFrame:
    """Every vector in its home cell and in those it visits."""
    of_group: dict[tuple[str, int], np.ndarray] = {}
    for name in {(p.label, len(p.embedding)) for p in pivots}:
        of_group[name] = unit_vectors([np.array(p.embedding) for p in pivots if (p.label, len(p.embedding)) == name])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (label, width), part in batch.groupby(["label", batch["embedding"].map(len)]):
                units = unit_vectors(part["embedding"].tolist())
                centres = of_group.get((label, width), np.zeros((1, width)))  # a group without a pivot is one cell
                near = units @ centres.T
                home = near.argmax(axis=1)
                own = near[np.arange(len(near)), home]
                apart = np.linalg.norm(centres[home][:, None] - centres[None], axis=2)
                row, cell = np.nonzero(own[:, None] - near <= (reach + MARGIN) * apart)
                at_home = home[row] == cell
                core = at_home & (np.sqrt(np.maximum(2 - 2 * own[row], 0)) <= reach / 2 - MARGIN)
                packed = [unit.tobytes() for unit in units]
                yield pd.DataFrame({
                    "vector": part["vector"].to_numpy()[row], "cell": [f"{c}:{width}:{label}" for c in cell], "home": at_home, "core": core,
                    "low": part["low"].to_numpy()[row], "weight": part["weight"].to_numpy()[row], "unit": [packed[i] for i in row],
                })

    return distinct.select("vector", "label", "embedding", "low", "weight").mapInPandas(place, PLACED)


def _compared(placed: DataFrame, cosine: float, tile_rows: int) -> DataFrame:
    """What the tiles of all cells find: (vector, links) with the weight of its partners there, and links (high, low).

    A cell's core and the rest are cut into blocks. One tile compares a block of vectors at home with a block
    of all that are there, except for core with core.
    """
    blocks = lambda part: F.ceil(F.count_if(part) / tile_rows)
    large = placed.groupBy("cell").agg(blocks(F.col("core")).alias("cores"), blocks(~F.col("core")).alias("rests"))
    large = large.where("cores > 1 or rests > 1")  # each has over `tile_rows` rows, so there are few
    sized = placed.join(F.broadcast(large), "cell", "left").fillna(1, ["cores", "rests"])
    core, mine = F.col("core"), F.pmod(F.xxhash64("vector"), F.when(F.col("core"), F.col("cores")).otherwise(F.col("rests")))
    none = F.array().cast("array<struct<asks:boolean,left:boolean,right:boolean,i:long,j:long>>")

    def tiles(asks: bool, left: Column, right: Column, others: str) -> Column:
        pair = lambda n: (mine, n) if asks else (n, mine)
        place = lambda n: F.struct(
            F.lit(asks).alias("asks"), left.alias("left"), right.alias("right"), pair(n)[0].cast("long").alias("i"), pair(n)[1].cast("long").alias("j")
        )
        return F.when(F.col(others) > 0, F.transform(F.sequence(F.lit(0).cast("long"), F.col(others) - 1), place)).otherwise(none)

    no = F.lit(False)
    asking = F.concat(tiles(True, core, no, "rests"), F.when(core, none).otherwise(tiles(True, no, ~no, "cores")))
    asked = F.concat(tiles(False, no, core, "rests"), F.when(core, none).otherwise(tiles(False, ~no, no, "cores")))
    dealt = sized.withColumn("tile", F.explode(F.concat(F.when(F.col("home"), asking).otherwise(none), asked)))
    dealt = dealt.select("cell", "tile.*", "vector", "low", "weight", "unit")

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        asks = part["asks"].to_numpy()
        mine, others = part[asks], part[~asks]
        if not len(mine) or not len(others):
            return pd.DataFrame({"vector": [], "links": [], "high": [], "low": []}, dtype="Int64")
        units = lambda rows: np.frombuffer(b"".join(rows["unit"]), np.float64).reshape(len(rows), -1)
        partners, low, other_low = units(others), mine["low"].to_numpy(), others["low"].to_numpy()
        counts, links = [], pd.DataFrame({"high": [], "low": []}, dtype="int64")
        for start in range(0, len(mine), 256):
            near = units(mine.iloc[start : start + 256]) @ partners.T >= cosine
            counts.append(near @ others["weight"].to_numpy())
            one, other = np.nonzero(near)
            ends = np.stack([low[start + one], other_low[other]])
            ends = ends[:, ends[0] != ends[1]]
            if ends.size:
                links = stars(pd.concat([links, pd.DataFrame({"high": ends.max(axis=0), "low": ends.min(axis=0)})]))
        found = pd.DataFrame({"vector": mine["vector"], "links": np.concatenate(counts)}, dtype="Int64")
        return pd.concat([found, links.astype("Int64")])[["vector", "links", "high", "low"]]

    return dealt.groupBy("cell", "left", "right", "i", "j").applyInPandas(compare, "vector long, links long, high long, low long")
