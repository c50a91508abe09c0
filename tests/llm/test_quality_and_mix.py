"""Quality rules, quality scores, shards and source mixes."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from crashscope.llm.line_rules import apply_line_rules
from crashscope.llm.mixing import fair_queue, mixed_documents
from crashscope.llm.passage_quality import score_quality
from crashscope.llm.sharding import shard_by_bytes

WORD = r"[^\x20\x09-\x0D]+"


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD, text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_line_rules(odd_table, odd_documents, no_documents, small_documents, labels):
    for table in (odd_documents, odd_table.select("doc_id", "text")):
        texts = defaultdict(list)
        for r in table.collect():
            texts[r.doc_id].append(plain_counts(r.text))
        for r in apply_line_rules(table, labels).collect():
            counts = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
            assert counts in texts[r.doc_id]
            assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) and not (r.kept and r.base_failed)
    assert apply_line_rules(no_documents, labels).count() == 0
    assert apply_line_rules(odd_documents, labels.limit(0)).where("kept = base_failed").count() == 0
    judged = apply_line_rules(small_documents, labels).join(labels, "doc_id").where("not base_failed").groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
    kept = dict(judged.collect())
    assert kept[1] > 0.97 and kept[0] < 0.1


def test_quality_model_on_held_out_documents(small_documents, labels, odd_documents, no_documents):
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    rows = score_quality(small_documents, labels.where(~held)).join(labels.where(held), "doc_id").collect()
    right = [(r.score >= 0.5) == bool(r.quality) for r in rows]
    assert sum(right) / len(right) > 0.97
    scores = score_quality(odd_documents, labels).collect()
    assert len(scores) == 13 and all(0 <= r.score <= 1 for r in scores)
    assert score_quality(no_documents, labels).count() == 0
    assert {r.score for r in score_quality(odd_documents, labels.limit(0)).collect()} == {0.5}


def test_shards(small_documents, odd_documents, no_documents, spark):
    copies = spark.range(3000).select("id", F.lit("the same text").alias("text")).toDF("doc_id", "text")
    for table, near in ((small_documents, 0.25), (copies, 0.05), (odd_documents, None)):
        rows = shard_by_bytes(table).collect()
        assert sorted((r.doc_id is None, r.doc_id or 0, r.size, r.text_crc32) for r in rows) == sorted(
            (r.doc_id is None, r.doc_id or 0, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in table.collect()
        )
        shards, slots = Counter(), defaultdict(list)
        for r in rows:
            shards[r.shard] += r.size
            slots[r.shard].append(r.slot)
        assert all(sorted(found) == list(range(len(found))) for found in slots.values())
        if near:
            mean = sum(shards.values()) / 16
            assert len(shards) == 16 and max(abs(s - mean) for s in shards.values()) < near * mean
    assert shard_by_bytes(no_documents).count() == 0


def expected_targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    free, left, targets = set(order), float(sum(sizes.values())), {}
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > most * sizes[s]}
        if not over:
            return targets | share
        for s in over:
            targets[s] = most * sizes[s]
            left -= targets[s]
        free -= over
    return targets


def test_source_mix(small_documents, odd_documents, no_documents):
    for table in (small_documents, odd_documents):
        rows, sizes, taken = fair_queue(table, piece=1).collect(), Counter(), Counter()
        words = Counter((r.doc_id, len(re.findall(WORD, r.text or ""))) for r in table.collect())
        assert Counter((r.doc_id, r["size"]) for r in rows) == words
        for r in rows:
            sizes[r.source] += r["size"]
            taken[r.source] += r.taken
            assert 0 <= r.taken <= 3 * r["size"]
        targets = expected_targets(sizes)
        for r in rows:
            assert r.target == pytest.approx(targets[r.source]) and r.source_size == sizes[r.source]
        assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
        assert sorted(map(str, rows)) == sorted(map(str, fair_queue(table.repartition(5), piece=1).collect()))
    assert fair_queue(no_documents).count() == 0


def test_source_mix_equals_a_plain_queue(spark, small_documents):
    """All pieces of all copies in one list by finish time, taken from the front until the budget is spent."""
    few = spark.createDataFrame([(i, "word " * n, s) for i, (n, s) in enumerate([(900, "a"), (7, "b"), (0, "b"), (40, None), (1, "c")])], "doc_id long, text string, source string")
    for table, ranges in ((small_documents, 1024), (small_documents, 3), (few, 16)):
        rows = fair_queue(table, ranges=ranges).collect()
        pieces = [
            ((copy * r.source_size + r.queued + end) / r.target, r.doc_id, copy * r["size"] + end, min(32, end - begin))
            for r in rows for copy in range(3) for begin in range(0, r["size"], 32) for end in [min(begin + 32, r["size"])]
        ]
        left, taken = sum(r["size"] for r in rows), Counter()
        for _, doc_id, _, words in sorted(pieces):
            taken[doc_id] += min(words, left)
            left -= min(words, left)
        assert {r.doc_id: r.taken for r in rows} == {r.doc_id: taken[r.doc_id] for r in rows}
        by_source, targets = Counter(), {r.source: r.target for r in rows}
        for r in rows:
            by_source[r.source] += r.taken
        assert all(abs(by_source[s] - targets[s]) <= 32 for s in targets)


def test_mixed_documents_keep_columns_of_any_name(spark):
    table = spark.createDataFrame([(i, "one two", "s", i, i, i) for i in range(9)], "doc_id long, text string, source string, row int, copy int, finish int")
    assert sorted(map(tuple, mixed_documents(table).collect())) == sorted(map(tuple, table.collect()))


def test_mixed_documents_follow_the_targets(small_documents):
    mixed = mixed_documents(small_documents)
    assert mixed.columns == small_documents.columns
    copies = Counter(r.doc_id for r in mixed.collect())
    planned = {r.doc_id: round(r.taken / r["size"] + 1e-9) for r in fair_queue(small_documents).where("size > 0").collect()}
    assert copies == Counter({i: n for i, n in planned.items() if n})
