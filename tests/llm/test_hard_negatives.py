"""Packed products are exact, and mined negatives equal a plain search over all rows."""

from __future__ import annotations

import math

import numpy as np

from crashscope.llm.hard_negatives import mine_hard_negatives, packed_products

COLUMNS = "vec_id long, embedding array<double>, label int, tile string, x double"


def test_packed_products_are_exact():
    draw = np.random.default_rng(0)
    for low, high in ((-150, 150), (5, 900), (-900, -3), (-(10**6), 10**6), (-(10**9), 10**9), (0, 1)):
        anchors, rows = draw.integers(low, high, (9, 33)), draw.integers(low, high, (70, 33))
        assert np.array_equal(np.stack(list(packed_products(anchors, rows))), anchors.astype(object) @ rows.T.astype(object))
    ends = np.array([[2**63 - 1, -(2**63)], [1, 0], [0, -1]])
    assert [x.tolist() for x in packed_products(ends, ends)] == [[2**63 - 1, 2**63 - 1, 2**63 - 1], [2**63 - 1, 1, 0], [2**63 - 1, 0, 1]]


def plain_search(rows: dict[int, tuple]) -> set[tuple]:
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, (v, _) in rows.items()}
    found = set()
    for a in (i for i in rows if i % 20 == 0):
        ranked = sorted((-int(whole[a] @ whole[i]), i) for i in rows if i != a)
        for score, p in [(-s, i) for s, i in ranked if rows[i][1] == rows[a][1]][:5]:
            hard = [(-s, i) for s, i in ranked if rows[i][1] != rows[a][1] and 80 * score <= -100 * s <= 100 * score]
            found |= {(a, p, rank, i, score, s) for rank, (s, i) in enumerate(hard[:5], 1)}
    return found


def test_negatives_equal_plain_search(spark):
    draw = np.random.default_rng(2)
    rows = {i: (draw.normal(0, 0.3, 6).tolist(), int(draw.integers(0, 4))) for i in range(500)}
    rows |= {i: (rows[40][0], i % 2) for i in range(500, 620)}  # ties
    rows[620] = (rows[3][0], 99)  # an anchor without positives
    table = spark.createDataFrame([(i, v, label, "t", None) for i, (v, label) in rows.items()], COLUMNS).repartition(4)
    want = plain_search(rows)
    assert want
    for cut in ({}, {"tile": 60, "anchor_tile": 9}):
        found = [tuple(r) for r in mine_hard_negatives(table, "vec_id % 20 = 0", **cut).collect()]
        assert len(found) == len(want) and set(found) == want


def test_negatives_of_odd_rows(spark):
    v = [0.5, 0.25]
    rows = [
        (0, v, 1), (1, v, 1), (1, v, 1), (2, v, 2), (3, v, None), (None, v, 2), (4, None, 2), (5, [math.nan, 1.0], 2), (6, [None, 1.0], 2),
        (7, [math.inf, 1.0], 2), (8, [], 2), (9, [0.5], 2), (20, [1e300, 1.0], 3), (21, [1e300, 1.0], 3), (22, [1e300, 2.0], 4),
    ]
    table = spark.createDataFrame([(*row, None, None) for row in rows], COLUMNS)
    most, score = 2**63 - 1, 128 * 128 + 64 * 64
    found = sorted(tuple(r) for r in mine_hard_negatives(table, "vec_id % 20 = 0").collect())
    assert found == [(0, 1, 1, 2, score, score), (20, 21, 1, 0, most, most), (20, 21, 2, 1, most, most), (20, 21, 3, 2, most, most), (20, 21, 4, 22, most, most)]
    assert mine_hard_negatives(table.limit(0), "vec_id % 20 = 0").count() == 0
