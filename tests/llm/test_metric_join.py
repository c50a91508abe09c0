"""Links between similar vectors equal a comparison of all pairs, however cells and tiles are cut."""

from __future__ import annotations

import math

import numpy as np
import pytest

from crashscope.llm.metric_join import link_similar_vectors

COLUMNS = "vec_id long, embedding array<double>, label int, cell string, weight double"


def all_pairs(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    """Number of links and smallest reachable id of every usable row."""
    usable = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in rows]
    near = {i: [j for j, w, b in usable if j != i and a == b and len(v) == len(w) and v @ w >= 0.93] for i, v, a in usable}
    low = {i: i for i in near}
    while any(low[i] > low[j] for i in near for j in near[i]):
        low = {i: min([low[i], *(low[j] for j in near[i])]) for i in near}
    return {i: (len(near[i]), low[i]) for i in near}


def made_up_vectors() -> list[tuple]:
    """Chains of drifting vectors, a dense group around one centre, copies, and loose vectors, in three labels."""
    draw = np.random.default_rng(4)
    found = []
    for chain in range(12):
        step = draw.normal(size=6)
        for _ in range(20):
            step = step + draw.normal(0, 0.22, 6)
            found.append((step, chain % 3))
    centre = draw.normal(size=6)
    found += [(centre + draw.normal(0, spread, 6), 1) for spread in (0.02, 0.1, 0.3) for _ in range(60)]
    found += [(found[5][0], found[5][1])] * 40 + [(found[5][0] * 3, found[5][1]), (found[5][0], 2)]
    order = draw.permutation(len(found)).tolist()
    return [(i, found[k][0].tolist(), found[k][1]) for i, k in enumerate(order)]


@pytest.mark.parametrize("cut", [{}, {"cell_rows": 25, "tile_rows": 16}, {"cell_rows": 60, "tile_rows": 4096}])
def test_links_equal_all_pairs(spark, cut):
    rows = made_up_vectors()
    table = spark.createDataFrame([(*row, "x", 0.5) for row in rows], COLUMNS).repartition(4)
    found = {r.vec_id: (r.n_links, r.component_id) for r in link_similar_vectors(table, **cut).collect()}
    assert found == all_pairs(rows)


def test_links_of_odd_rows(spark):
    v = [1.0, 2.0, 3.0]
    rows = [
        (1, v, 1), (2, v, 1), (2, v, 1), (3, v, None), (4, None, 1), (5, [0.0] * 3, 1), (6, [math.nan, 1.0, 1.0], 1), (7, [1.0, None, 1.0], 1),
        (None, v, 1), (8, [], 1), (9, [1.0, 2.0], 1), (10, [x * 1e300 for x in v], 1), (11, [x * 1e-300 for x in v], 1), (12, [math.inf, 0.0, 0.0], 1),
    ]
    table = spark.createDataFrame([(*row, None, None) for row in rows], COLUMNS)
    found = sorted(link_similar_vectors(table).collect(), key=lambda r: (r.vec_id is None, r.vec_id))
    assert [tuple(r) for r in found if r.vec_id in (1, 2, 10, 11)] == [(1, 4, 1, True), (2, 4, 1, False), (2, 4, 1, False), (10, 4, 1, False), (11, 4, 1, False)]
    assert all((r.n_links, r.component_id, r.kept) == (0, r.vec_id, True) for r in found if r.vec_id not in (1, 2, 10, 11))
    assert len(found) == len(rows) and link_similar_vectors(table.limit(0)).count() == 0
