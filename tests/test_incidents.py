"""Linked incidents equal a comparison of all pairs, also where many reports share one street and hour."""

from __future__ import annotations

import datetime as dt
import math
import random

from crashscope.operators.incidents import link_incidents

SCHEMA = "id string, source string, street string, start_time timestamp_ntz, start_lat double, start_lng double"


def match(a: tuple, b: tuple) -> bool:
    if None in a[1:4] + b[1:4] or a[1] == b[1] or a[2].strip(" ").lower() != b[2].strip(" ").lower() or abs(a[3] - b[3]) > dt.timedelta(minutes=10):
        return False
    p, q = math.radians(a[4]), math.radians(b[4])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[5] - a[5]) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(h)) <= 0.25


def test_equals_all_pairs(spark):
    # Reports are made up.
    draw, start = random.Random(3), dt.datetime(2021, 6, 1)
    rows = []
    for i in range(500):
        busy = i % 3 == 0
        time = start + dt.timedelta(seconds=draw.randrange(7200 if busy else 86_400))
        place = (49.9 + draw.random() * 0.02, -120 + draw.random() * (0.02 if busy else 0.05))
        rows.append((f"A-{i:03}", draw.choice("XYZ"), "Main St" if busy else draw.choice(["Oak Ave", " oak ave ", "I-5 N"]), time, *place))
    alike = rows[0][2:]
    rows += [("B-1", "X", *alike), ("B-2", "X", *alike), ("B-3", "Y", *alike)]  # copies within one source, and another's report
    rows += [("C-1", "X", "Lone Rd", *alike[1:]), ("C-2", "X", "Lone Rd", *alike[1:])]  # one source alone links nothing
    rows += [("D-1", None, *alike), ("D-2", "X", None, *alike[1:]), ("D-3", "X", "Main St", None, *alike[2:]), ("D-4", "Y", "Main St", alike[1], 10.0, 10.0)]
    low = {r[0]: r[0] for r in rows}
    changed = True
    pairs = [(a[0], b[0]) for a in rows for b in rows if a[0] != b[0] and a[4] > 24 and b[4] > 24 and match(a, b)]
    while changed:
        changed = False
        for a, b in pairs:
            if low[b] < low[a]:
                low[a], changed = low[b], True
    sizes = {i: list(low.values()).count(i) for i in set(low.values())}
    found = {r.id: (r.incident_id, r.reports) for r in link_incidents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: (root, sizes[root]) for i, root in low.items()}
    assert max(sizes.values()) > 3 and found["C-2"] == ("C-2", 1)
