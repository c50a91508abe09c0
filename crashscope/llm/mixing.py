"""Mix sources to target weights by weighted fair queueing.

The documents of a source queue in shuffled order, again and again. Each has a virtual finish time: the words
that its source has queued up to its end, divided by the source's target. The mix takes all queues in order of
finish time and stops when the total budget of words is spent, so every source gets on at its own pace and
comes out near its target. Only DataFrame functions run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from crashscope.llm.shared import WORD, noted_folders, remove_folders, stored

WEIGHTS = (5, 2, 1)
#: Finish times are cut into ranges that hold about this many words, so that one task can sort the last range.
RANGE_WORDS = 10_000_000


def fair_queue(
    documents: DataFrame, weights: Sequence[float] = WEIGHTS, most_repeats: int = 3, piece: int = 32, ranges: int = 1024, seed: int = 17,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Each document's place in its source's queue and the words that the mix takes of it.

    Sources, ordered by code point with null last, take the weights in turn and share a budget of all
    words. A source gives at most `most_repeats` times its size; what it can't give is shared by weight
    among the others. Columns: doc_id, source, size, source_size, target (the source's), queued (words
    of the source ahead of the document), taken (repeats counted), and those of `documents` named in `carried`.

    A document queues in pieces of at most `piece` words, each with a finish time of its own: a very long one
    would else hold its whole source back. The budget ends inside a piece, which is cut there.

    The queue order is a seeded hash of doc_id, so reruns agree. It is cut into `ranges` hash ranges a
    source, whose totals give each range its start; a source with a third of all rows is spread over
    as many tasks. Finish times are sorted in ranges too: sums over whole ranges show in which one the budget
    ends, all pieces before it are taken, and only that range needs its exact order. Null texts have size 0;
    rows with equal ids stand side by side; an empty table gives an empty result.
    """
    sized = stored(
        documents.select(
            "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), F.col("doc_id")).alias("ticket"), *carried,
        ),
        "mix-sizes",
    ).withColumn("range", F.floor(F.col("ticket") / F.lit(2.0**64 / ranges)).cast("int"))
    parts = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    ahead = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("source", "range", F.coalesce(F.sum("range_size").over(ahead), F.lit(0)).alias("start"))
    placed = starts.join(source_targets(parts, weights, most_repeats), starts["source"].eqNullSafe(F.col("name"))).drop("name")
    placed = placed.select(F.col("source").alias("s"), F.col("range").alias("r"), "start", "source_size", "target")
    queue = sized.join(placed, sized["source"].eqNullSafe(placed["s"]) & (sized["range"] == placed["r"]))
    before = Window.partitionBy("source", "range").orderBy("ticket", "doc_id", "size", *carried).rowsBetween(Window.unboundedPreceding, -1)
    queue = queue.withColumn("queued", F.col("start") + F.coalesce(F.sum("size").over(before), F.lit(0)))
    queue = queue.select("doc_id", "source", "size", "source_size", "target", "queued", *carried, F.monotonically_increasing_id().alias("place"))
    return _until_budget(stored(queue, "mix-queue"), most_repeats, piece, ranges).select(
        "doc_id", "source", "size", "source_size", "target", "queued", "taken", *carried
    )


def _until_budget(queue: DataFrame, most_repeats: int, piece: int, ranges: int) -> DataFrame:
    """Adds taken: the words of each document whose finish time comes before the budget of all words is spent."""
    budget = queue.agg(F.sum("size")).first()[0] or 0
    ranges = max(ranges, budget // RANGE_WORDS)
    pieces = F.ceil(F.col("size") / piece)

    def at(n: Column) -> Column:
        begin = (n % pieces) * piece
        end = F.least(F.col("size"), begin + piece)
        finish = (F.floor(n / pieces) * F.col("source_size") + F.col("queued") + end) / F.col("target")
        # Nothing that finishes after twice the time in which all targets are met can come before the end of the budget.
        return F.struct(F.least(F.floor(finish * ranges), F.lit(2 * ranges)).alias("range"), finish.alias("finish"), n.alias("n"), (end - begin).alias("words"))

    queue = queue.withColumn("pieces", F.when(F.col("size") > 0, F.transform(F.sequence(F.lit(0).cast("long"), most_repeats * pieces - 1), at)))
    sums = queue.select(F.explode("pieces").alias("p")).groupBy("p.range").agg(F.sum("p.words").alias("words"))
    so_far = F.sum("words").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("words")
    last = sums.select("range", so_far.alias("before")).where(F.col("before") < budget).orderBy(F.desc("range")).first()
    if last is None:
        return queue.withColumn("taken", F.lit(0).cast("long"))
    whole = F.aggregate(F.filter("pieces", lambda p: p["range"] < last.range), F.lit(0).cast("long"), lambda total, p: total + p["words"])
    ending = queue.select("place", "doc_id", F.explode(F.filter("pieces", lambda p: p["range"] == last.range)).alias("p"))
    order = Window.orderBy("p.finish", "doc_id", "p.n", "place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = budget - last.before - (F.sum("p.words").over(order) - F.col("p.words"))
    ending = ending.select("place", F.greatest(F.lit(0), F.least(F.col("p.words"), left)).alias("words")).groupBy("place").agg(F.sum("words").alias("ending"))
    taken = F.coalesce(whole, F.lit(0)) + F.coalesce("ending", F.lit(0))
    return queue.join(ending, "place", "left").withColumn("taken", taken.cast("long"))


def source_targets(parts: DataFrame, weights: Sequence[float] = WEIGHTS, most_repeats: int = 3) -> DataFrame:
    """Columns name, source_size and target, one row a source, from rows with source and range_size.

    In order of the clock level at which a source runs dry, the level that the remaining sources would
    share is highest at the first source that can still pay it; every target follows from that level.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    sources = parts.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    sources = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
    sources = sources.withColumn("most", (most_repeats * F.col("source_size")).cast("double"))
    rank = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    dry, rest, everything = rank.rowsBetween(Window.unboundedPreceding, -1), rank.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(dry), F.lit(0.0))) / F.sum("weight").over(rest)
    return sources.withColumn("level", level).select(
        F.col("source").alias("name"), "source_size",
        F.least("most", F.col("weight") * F.max("level").over(everything)).alias("target"),
    )


def mixed_documents(documents: DataFrame, weights: Sequence[float] = WEIGHTS, most_repeats: int = 3) -> DataFrame:
    """The mix itself: whole rows of `documents`, repeated as taken, sorted by virtual finish time.

    The document at which a source meets its target is kept if at least half of it is taken. Rows are
    numbered, so each is repeated as its own place in the queue says, whatever its id.
    """
    with noted_folders() as steps:
        rows = stored(documents.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")), "mix-rows")
        queue = fair_queue(rows.select("row", "document.doc_id", "document.source", "document.text"), weights, most_repeats, carried=["row"]).where("size > 0")
        plan = queue.withColumn("copies", F.round(F.col("taken") / F.col("size")).cast("int")).where("copies > 0").drop("doc_id", "source", "taken")
    # Stored before they are repeated and sorted, so that the texts of one shuffle at a time are on disk.
    taken = stored(rows.join(plan, "row"), "mix-taken")
    remove_folders(documents.sparkSession, steps)
    repeated = taken.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    finish = (F.col("copy") * F.col("source_size") + F.col("queued") + F.col("size")) / F.col("target")
    return repeated.select("document", finish.alias("finish")).orderBy("finish", "document.doc_id").select("document.*")
