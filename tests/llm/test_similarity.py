"""Near-duplicate groups and vector search equal brute force over all pairs."""

from __future__ import annotations

import math
import re
from itertools import combinations

import numpy as np

from pyspark.sql import functions as F

from crashscope.llm import jaccard
from crashscope.llm.jaccard import similar_groups
from crashscope.llm.vector_search import top_inner_products


def brute_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    low = {i: i for i in texts}

    def root(i: int) -> int:
        while low[i] != i:
            i = low[i]
        return i

    for a, b in combinations(texts, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low[max(root(a), root(b))] = min(root(a), root(b))
    return {i: (len(sets[i]), root(i)) for i in texts}


def groups(documents) -> dict[int, tuple[int, int]]:
    return {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(documents).collect()}


def test_groups_equal_brute_force(spark, odd_table, small_documents):
    for table in (odd_table.where("doc_id is not null").dropDuplicates(["doc_id"]).limit(250), small_documents.where("doc_id % 4 < 2")):
        table = spark.createDataFrame([(r.doc_id, r.text) for r in table.collect()], "doc_id long, text string")
        assert groups(table) == brute_groups({r.doc_id: r.text for r in table.collect()})


def test_chains_of_edited_copies(spark):
    draw = np.random.default_rng(5)
    texts = {}
    for family in range(12):
        words = [f"w{x}" for x in draw.integers(0, 4000, int(draw.integers(5, 400)))]
        for copy in range(15):
            texts[len(texts)] = " ".join(words)
            for _ in range(int(draw.integers(0, 3 + len(words) // 40))):
                words[int(draw.integers(0, len(words)))] = f"x{draw.integers(0, 10**6)}"
    assert groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string")) == brute_groups(texts)


def test_long_chains_reach_their_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "STAR_LINKS", 50)  # many tasks, so that stars of different tasks touch
    ids = np.random.default_rng(2).permutation(400).tolist()
    chains = [ids[:250], ids[250:398], ids[398:]]
    links = [(max(a, b), min(a, b)) for chain in chains for a, b in zip(chain, chain[1:])]
    table = spark.createDataFrame(links + links[:9] + [(5, 5)], "high long, low long").repartition(8)
    found = sorted((r.high, r.low) for r in jaccard.smallest_reached(table).collect())
    assert found == sorted((i, min(chain)) for chain in chains for i in chain if i != min(chain))
    assert jaccard.smallest_reached(table.limit(0)).count() == 0


def test_groups_of_odd_rows(odd_documents, no_documents):
    rows = [(r.doc_id, r.n_shingles, r.component_id) for r in similar_groups(odd_documents).collect()]
    found = {i: (n, c) for i, n, c in rows}
    assert len(rows) == 13 and found[1] == found[0] and found[1][1] == 0 and found[10][1] == 0
    assert found[2] == (0, 2) and found[3] == (0, 3) and found[5] == (1, 5) and found[None][1] is None
    assert similar_groups(no_documents).count() == 0


def test_vector_search_equals_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = {i: draw.normal(0, 0.3, 8).tolist() for i in range(300)}
    vectors.update({i: vectors[7] for i in range(300, 360)})  # ties
    rows = [*vectors.items(), (7, vectors[7]), (400, None), (401, [math.nan] * 8), (450, [1.0, None] * 4), (452, [math.inf] * 8), (500, [1.0, 2.0]), (None, [0.0] * 8)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, tile string")
    found = {}
    for r in top_inner_products(table, "vec_id % 50 = 0", k=5, tile=100, query_tile=4, block=16).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.score, r.vec_id)
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors.items()}
    for q in range(0, 360, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert [found[q][k] for k in range(1, 6)] == [(-s, i) for s, i in best]
    assert set(found) == set(range(0, 360, 50))
    assert top_inner_products(table.limit(0), "vec_id % 50 = 0").count() == 0


def test_vector_search_with_very_large_components(spark):
    table = spark.createDataFrame([(0, [1e300, 1.0]), (1, [1e300, 0.0]), (2, [-1e300, 2.0]), (3, [0.0, 1.0])], "vec_id long, embedding array<double>")
    found = [(r.rank, r.vec_id) for r in top_inner_products(table, "vec_id = 0").orderBy("rank").collect()]
    assert found == [(1, 1), (2, 3), (3, 2)]


def test_likely_ids_lose_none_and_let_few_others_pass(spark):
    rows = spark.range(-5000, 5000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    wanted = rows.where("doc_id % 7 = 0").select("doc_id")
    found = {row.doc_id for row in jaccard._likely_among(rows, wanted).collect()}
    exact = {i for i in range(-5000, 5000) if i % 7 == 0}
    assert exact <= found and len(found - exact) < 20
    assert jaccard._likely_among(rows, wanted.limit(0)).isEmpty()
