"""Join documents whose sets of word shingles have a Jaccard similarity of 0.8 or more.

No link is lost and no group is expanded into all its pairs:

1. Linked documents have similar sizes. A document with more than a fifth of its shingles found in no
   other document of about its size can't link. Counting only shingles in a fixed share of the hash
   range proves this for most documents (`_rare_counts`).
2. The rest collapse to one representative for each distinct set, and the same proof is tried again
   among the representatives: a shingle that only copies of one text hold now counts as rare. Sets that
   link share one of their first shingles in hash order, which groups what remains into families.
3. A family is cut into size bands and these into blocks. A tile compares two blocks of compatible
   sizes: bit counts of hashed bitmaps bound each overlap from above, and what remains is intersected
   exactly. A tile returns only the links that connect its members.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from crashscope.llm.shared import stored

SHINGLE = 5
#: Share of the hash range whose shingles are counted to rule documents out.
COUNTED = 0.3
#: Sizes of linked sets differ by less than this factor, so they lie in one size band or in neighbouring ones.
BAND = 1.2500001
#: Shingles in one block of a tile.
BLOCK_SHINGLES = 250_000
#: Bytes of text or shingles for each tile in which shingles are counted.
TILE_BYTES = 32 << 20
#: Tasks that may share the copies of one text.
SALTS = 64
#: Most shingles that the driver lists as common. The list only orders the work; results don't depend on it.
MOST_COMMON = 50_000
#: Documents whose shingle counts travel together.
TRAVEL = 4096
#: Bits of the bitmap that tells which ids are worth a further look: 8 MB, whatever the number of ids.
ID_BITS = 1 << 26
#: Links that a task reduces together.
STAR_LINKS = 2_000_000


#: Words whose hashes a worker keeps; it outlives its tasks, so this bounds what it holds between them.
HASHED_WORDS = 100_000


class WordHashes(dict):
    """64-bit hashes of words, each computed once while there is room."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < HASHED_WORDS:
            self[word] = value
        return value


HASHES = WordHashes()


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The sorted 64-bit hashes of each text's distinct shingles.

    Letters A-Z count as a-z; words end at ASCII white space. A text of one to four words has one shingle.
    """
    if len(HASHES) >= HASHED_WORDS:
        HASHES.clear()  # so that words of other documents get their turn
    split = (text.encode("utf-8", "surrogatepass").lower().split() for text in texts)
    return [_shingles(np.fromiter(map(HASHES.__getitem__, found), np.uint64, len(found))) for found in split]


def _shingles(words: np.ndarray) -> np.ndarray:
    if not len(words):
        return words
    width = min(SHINGLE, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + (words[i : len(words) - width + 1 + i] ^ words[i : len(words) - width + 1 + i] >> np.uint64(31))
    total = (total ^ total >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(total ^ total >> np.uint64(32))


def similar_groups(documents: DataFrame) -> DataFrame:
    """Per document its shingle count and the smallest doc_id that it reaches through links, itself included.

    Null and empty texts have no shingles and no links. Rows with equal ids count as linked; a null id
    takes part in no link and has no component.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    counted = stored(_rare_counts(texts, "text", lambda batch: shingle_sets(batch["text"].tolist())), "shingle-counts")
    able = _likely_among(texts.where("doc_id is not null"), counted.where("able").select("doc_id"))
    members = able.mapInPandas(_digests, "doc_id long, digest binary").withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))
    members = stored(members, "set-digests")
    shares = stored(members.groupBy("digest", "salt").agg(F.min("doc_id").alias("first")), "copies")
    firsts = shares.groupBy("digest").agg(F.min("first").alias("low"))
    # Only the first of all copies brings its set along; the few others that slip through count as sets of their own.
    distinct = _likely_among(texts, firsts.select(F.col("low").alias("doc_id"))).mapInPandas(_sets, "doc_id long, n long, shingles binary")
    distinct = stored(distinct, "distinct-sets")
    able = stored(_rare_counts(distinct, "shingles", lambda batch: [np.frombuffer(x, np.uint64) for x in batch["shingles"]]).where("able").select("doc_id"), "linkable")
    distinct = _likely_among(distinct, able).withColumnRenamed("doc_id", "id")
    links = _links(distinct, _families(distinct))
    copies = members.join(shares, ["digest", "salt"]).select(F.col("doc_id").alias("high"), F.col("first").alias("low"))
    copies = copies.union(shares.join(firsts, "digest").select("first", "low"))
    groups = smallest_reached(links.select("high", "low").union(copies.where("high != low")))
    return (
        counted.join(groups.select(F.col("high").alias("doc_id"), "low"), "doc_id", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("low", "doc_id").alias("component_id"))
    )


def _rare_counts(rows: DataFrame, content: str, sets_of: Callable[[pd.DataFrame], list[np.ndarray]]) -> DataFrame:
    """doc_id, n (shingles) and able: whether the row may have links. `sets_of` gives the sets of a batch of rows.

    Shingles travel in arrays, one for each hash tile and group of documents, with their set's size band
    in the last byte. A tile sends back the owners of those that it has not seen in a similar band. There are
    enough tiles for the size of the column `content`, so that each fits into a task.
    """
    size = rows.agg(F.sum(F.octet_length(content))).first()[0] or 0
    tiles = max(2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // TILE_BYTES)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, len(batch), TRAVEL):
                part = batch.iloc[start : start + TRAVEL]
                sets = sets_of(part)
                sizes = np.array([len(x) for x in sets], np.int64)
                shingles, owners = np.concatenate(sets), np.repeat(np.arange(len(sets), dtype="<u2"), sizes)
                bands = np.repeat((np.log(np.maximum(sizes, 1)) / math.log(BAND)).astype(np.uint64), sizes)
                counted = shingles < np.uint64(int(COUNTED * 2**64))
                shingles, owners = shingles[counted] >> np.uint64(8), owners[counted]
                tile = (shingles % np.uint64(tiles)).astype(np.int32)
                shingles = shingles << np.uint64(8) | bands[counted]
                order = np.argsort(tile, kind="stable")
                ends = np.cumsum(np.bincount(tile, minlength=tiles))
                shingles, owners = shingles[order].tobytes(), owners[order].tobytes()
                begins = np.concatenate([[0], ends[:-1]]).tolist()
                out = pd.DataFrame({
                    "tile": np.arange(tiles, dtype=np.int32), "bunch": group,
                    "shingles": [shingles[8 * a : 8 * b] for a, b in zip(begins, ends.tolist())],
                    "owners": [owners[2 * a : 2 * b] for a, b in zip(begins, ends.tolist())], "ids": None, "sizes": None,
                })
                at = group % tiles
                out.at[at, "ids"] = [None if pd.isna(x) else int(x) for x in part["doc_id"].array]
                out.at[at, "sizes"] = sizes
                filled = ends > begins
                filled[at] = True
                yield out[filled]
                group += 1

    def once(part: pd.DataFrame) -> pd.DataFrame:
        shingles = np.concatenate([np.frombuffer(x, np.uint64) for x in part["shingles"]])
        order = np.argsort(shingles)
        low, high = shingles[order[:-1]], shingles[order[1:]]
        alike = (low >> np.uint64(8) == high >> np.uint64(8)) & (high - low <= 1)
        single = np.ones(len(shingles), bool)
        single[order[:-1][alike]] = single[order[1:][alike]] = False
        ends = np.cumsum([len(x) // 8 for x in part["shingles"]]).tolist()
        owners = [np.frombuffer(x, "<u2") for x in part["owners"]]
        rare = [own[single[end - len(own) : end]].tobytes() for own, end in zip(owners, ends)]
        return pd.DataFrame({"bunch": part["bunch"], "rare": rare, "ids": part["ids"], "sizes": part["sizes"]})

    def total(part: pd.DataFrame) -> pd.DataFrame:
        own = part[part["ids"].notna()].iloc[0]
        sizes = np.asarray(own["sizes"])
        rare = np.bincount(np.frombuffer(b"".join(part["rare"]), "<u2"), minlength=len(sizes))
        ids = pd.array([None if pd.isna(x) else int(x) for x in own["ids"]], dtype="Int64")
        return pd.DataFrame({"doc_id": ids, "n": sizes, "able": (5 * rare <= sizes) & (sizes > 0)})

    dealt = rows.mapInPandas(deal, "tile int, bunch long, shingles binary, owners binary, ids array<long>, sizes array<long>")
    seen = dealt.groupBy("tile").applyInPandas(once, "bunch long, rare binary, ids array<long>, sizes array<long>")
    return seen.groupBy("bunch").applyInPandas(total, "doc_id long, n long, able boolean")


def _likely_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose doc_id is in `ids`, and few others, without moving any of `rows`.

    A row that slips through costs time only: sets are compared exactly later. The more ids there are to
    a bit, the more rows slip through.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS))
    blocks = ids.select(place.alias("place")).groupBy(F.shiftright("place", 15).alias("block"))
    bits = blocks.agg(F.bitmap_construct_agg(F.col("place") % 32768).alias("bits"))
    byte = F.conv(F.hex(F.substring(F.col("bits"), (place % 32768 / 8 + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    met = rows.join(F.broadcast(bits), F.shiftright(place, 15) == F.col("block"))
    return met.where(F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1).select(rows.columns)


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = shingle_sets(batch["text"].tolist())
        rows = pd.DataFrame({"doc_id": batch["doc_id"], "digest": [xxhash.xxh128_digest(x) for x in found]})
        yield rows[[len(x) > 0 for x in found]]


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = shingle_sets(batch["text"].tolist())
        rows = pd.DataFrame({"doc_id": batch["doc_id"], "n": [len(x) for x in found], "shingles": [x.tobytes() for x in found]})
        yield rows[rows["n"] > 0]


def _families(distinct: DataFrame) -> DataFrame:
    """id and family: sets that link are always in one family, which its smallest id names.

    Under any fixed order of all shingles, two sets that share four fifths of their shingles share one of
    the first fifth, plus one, of each. The order here is by hash, with the most common shingles last:
    else a sentence that many documents hold would join all of them. Only sets in one size band or in
    neighbouring ones are brought together.
    """

    def first_shingles(share: int, common: np.ndarray) -> DataFrame:
        def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = []
                for data, n in zip(batch["shingles"], batch["n"]):
                    shingles = np.frombuffer(data, np.int64)
                    late = common[np.searchsorted(common, shingles)] == shingles
                    found.append(np.concatenate([shingles[~late], shingles[late]])[: n * share // 5 + 1])
                if found:
                    rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
                    yield pd.DataFrame({"id": batch["id"].to_numpy()[rows], "n": batch["n"].to_numpy()[rows], "shingle": np.concatenate(found)})

        return distinct.mapInPandas(first, "id long, n long, shingle long")

    last = np.array([np.iinfo(np.int64).max])  # ends each list of common shingles, so that every search finds a place
    shared = first_shingles(2, last).groupBy("shingle").agg(F.count("*").alias("sharing"))
    common = shared.where(F.col("sharing") > 20).orderBy(F.desc("sharing"), "shingle").limit(MOST_COMMON).select("shingle").collect()
    keys = first_shingles(1, np.append(np.sort(np.array([row.shingle for row in common], np.int64)), last))
    band = F.floor(F.log("n") / math.log(BAND))
    keys = stored(keys.select("id", F.explode(F.array(F.xxhash64("shingle", band), F.xxhash64("shingle", band + 1))).alias("key")), "first-shingles")
    lowest = keys.groupBy("key").agg(F.min("id").alias("low"), F.count("*").alias("sharing")).where("sharing > 1").drop("sharing")
    links = keys.join(lowest, "key").where("id != low").select(F.col("id").alias("high"), "low").distinct()
    reached = smallest_reached(links)
    return reached.select(F.col("high").alias("id"), F.col("low").alias("family")).union(reached.select("low", "low").distinct())


def _links(distinct: DataFrame, families: DataFrame) -> DataFrame:
    """Links (high, low) that connect all similar sets, found tile by tile."""
    band = F.floor(F.log("n") / math.log(BAND)).cast("int")
    members = stored(distinct.select("id", "n").join(families, "id").withColumn("band", band), "families")
    bands = members.groupBy("family", "band").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    beside = bands.alias("own")
    for name, step in (("below", -1), ("above", 1)):
        other = bands.select(F.col("family").alias(f"{name}_family"), (F.col("band") - step).alias(f"{name}_band"), F.col("blocks").alias(name))
        beside = beside.join(other, (F.col("own.family") == F.col(f"{name}_family")) & (F.col("own.band") == F.col(f"{name}_band")), "left")
    beside = beside.select("own.family", "own.band", "own.blocks", "below", "above")
    mine = F.pmod(F.xxhash64("id"), F.col("blocks"))
    tile = lambda low, high, i, j: F.struct(F.col("family"), low.alias("low"), high.alias("high"), i.cast("long").alias("i"), j.cast("long").alias("j"))
    up_to = lambda n: F.sequence(F.lit(0).cast("long"), F.greatest(F.coalesce(n, F.lit(1)), F.lit(1)).cast("long") - 1)
    each = lambda n, make: F.transform(up_to(n), make)
    here = F.col("band")
    # A tile of two blocks also compares the members of each, so a block needs a tile of its own only if it has no partner.
    no_partner = (F.col("blocks") == 1) & F.col("above").isNull() & F.col("below").isNull()
    tiles = F.concat(
        F.transform(F.filter(up_to(F.col("blocks")), lambda j: (j != mine) | no_partner), lambda j: tile(here, here, F.least(mine, j), F.greatest(mine, j))),
        F.when(F.col("above") > 0, each(F.col("above"), lambda j: tile(here, here + 1, mine, j))).otherwise(F.array()),
        F.when(F.col("below") > 0, each(F.col("below"), lambda j: tile(here - 1, here, j, mine))).otherwise(F.array()),
    )
    load = members.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    buckets = max(int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")), load // BLOCK_SHINGLES)
    placed = members.join(beside, ["family", "band"]).withColumn("tile", F.explode(tiles)).select(F.xxhash64("tile").alias("tile"), "id")
    placed = stored(placed, "tiles")
    filled = placed.groupBy("tile").agg(F.count("*").alias("members")).where("members > 1").select("tile")
    placed = distinct.join(placed.join(filled, "tile"), "id").withColumn("bucket", F.pmod("tile", F.lit(buckets)))

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        found = [pair for _, rows in part.groupby("tile") if len(rows) > 1 for pair in connect(rows["id"].to_numpy(), [np.frombuffer(x, np.uint64) for x in rows["shingles"]])]
        return pd.DataFrame(found, columns=["high", "low"], dtype="int64")

    return stored(placed.groupBy("bucket").applyInPandas(compare, "high long, low long").distinct(), "set-links")


def connect(ids: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs (larger id, smaller id) of similar sets that connect all members which links connect."""
    sizes = np.array([len(x) for x in sets])
    width = 1 << int(2 * sizes.max() - 1).bit_length()
    bits = np.zeros((len(sets), max(width, 64)), bool)
    bits[np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets) % np.uint64(bits.shape[1])] = True
    bits = np.packbits(bits, axis=1).view(np.uint64)
    found, rest = [], np.argsort(-sizes, kind="stable")
    while len(rest) > 1:
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            one = waiting.pop()
            need = 4 * (sizes[one] + sizes[rest])  # similar: 9 * overlap >= 4 * (size + size)
            only_one = np.bitwise_count(bits[one] & ~bits[rest]).sum(axis=1, dtype=np.int64)
            only_rest = np.bitwise_count(bits[rest] & ~bits[one]).sum(axis=1, dtype=np.int64)
            likely = np.flatnonzero(9 * np.minimum(sizes[one] - only_one, sizes[rest] - only_rest) >= need)
            if not len(likely):
                continue
            others = [sets[i] for i in rest[likely]]
            joined = np.concatenate(others)
            hit = sets[one][np.minimum(np.searchsorted(sets[one], joined), sizes[one] - 1)] == joined
            overlap = np.add.reduceat(hit, np.cumsum([0] + [len(x) for x in others[:-1]]), dtype=np.int64)
            linked = likely[9 * overlap >= need[likely]]
            for other in rest[linked]:
                found.append((max(ids[one], ids[other]), min(ids[one], ids[other])))
            waiting.extend(rest[linked])
            rest = np.delete(rest, linked)
    return [(int(a), int(b)) for a, b in found if a != b]


def smallest_reached(links: DataFrame) -> DataFrame:
    """(high, low): for every id in `links` but the smallest of its component, that smallest id.

    Each task first reduces the links that it reads to stars around their smallest ids. While stars still
    touch each other, two steps bring them together: each id's larger neighbours, then its smaller ones,
    are linked to the smallest id that it sees. The number of rounds grows with the logarithm of the ids.
    """
    links = stored(links.where("high != low").select("high", "low").distinct(), "links")
    while True:
        tasks = links.count() // STAR_LINKS + 1
        links = stored(links.coalesce(tasks).mapInPandas(_stars, "high long, low long").distinct(), "stars")
        ends = links.select(F.col("high").alias("id"), F.lit(1).alias("led")).union(links.select("low", F.lit(0)))
        touching = ends.groupBy("id").agg(F.sum("led").alias("leaders"), F.min("led").alias("least"))
        if touching.where("leaders > 1 or leaders = 1 and least = 0").isEmpty():
            return links
        seen = links.union(links.select("low", "high")).toDF("at", "near")
        least = seen.groupBy("at").agg(F.least(F.min("near"), F.first("at")).alias("least"))
        large = stored(seen.where("near > at").join(least, "at").select(F.col("near").alias("high"), F.col("least").alias("low")).distinct(), "links")
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select(F.explode(F.array(F.struct(F.col("low").alias("high"), F.col("least").alias("low")), F.struct("high", F.col("least").alias("low")))).alias("s"))
        links = stored(small.select("s.high", "s.low").where("high != low").distinct(), "links")


def _stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links that connect the same ids, each to the smallest one; at most about STAR_LINKS are held at once."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= STAR_LINKS:
            yield stars(pd.concat(held))
            held = []
    if held:
        yield stars(pd.concat(held))


def stars(links: pd.DataFrame) -> pd.DataFrame:
    """Every linked id but the smallest of its component (high), with that smallest id (low)."""
    ids, ends = np.unique(links[["high", "low"]].to_numpy(), return_inverse=True)
    one, other = ends.reshape(-1, 2).T
    least = np.arange(len(ids))
    while (apart := least[one] != least[other]).any():
        a, b = least[one[apart]], least[other[apart]]
        np.minimum.at(least, np.maximum(a, b), np.minimum(a, b))
        while (nearer := least[least] != least).any():
            least[nearer] = least[least[nearer]]
    led = least != np.arange(len(ids))
    return pd.DataFrame({"high": ids[led], "low": ids[least[led]]})
