"""Follow-on accidents equal a comparison of all pairs, for spans from minutes to months and a dense spot."""

from __future__ import annotations

import datetime as dt
import math
import random

from crashscope.operators.follow_on import follow_on_accidents

SCHEMA = "id string, start_time timestamp_ntz, end_time timestamp_ntz, start_lat double, start_lng double"


def km(a: tuple, b: tuple) -> float:
    p, q = math.radians(a[3]), math.radians(b[3])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[4] - a[4]) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(h))


def all_pairs(rows: list[tuple]) -> dict[str, tuple]:
    found = {}
    for b in rows:
        near = [a for a in rows if None not in (a[1], a[2], b[1]) and a[1] < b[1] <= a[2] and km(a, b) <= 1.5]
        if near:
            last = max(a[1] for a in near)
            first = min((a for a in near if a[1] == last), key=lambda a: a[0])
            found[b[0]] = (len(near), first[0], (b[1] - last).total_seconds() / 60, km(first, b))
    return found


def test_equals_all_pairs(spark):
    draw, start = random.Random(5), dt.datetime(2021, 12, 20)
    rows = []
    for i in range(700):
        dense = i % 2
        time = start + dt.timedelta(minutes=draw.randrange(60 * 24 * 20), microseconds=draw.choice([0, 0, 1, 999_999]))
        lasts = dt.timedelta(minutes=draw.choice([0, 7, 59, 60, 61, 480, 481, 4000, 30_000, 90_000, -30]))
        rows.append((f"A-{i}", time, time + lasts, 49.9 + draw.random() * (0.01 if dense else 0.1), -120 + draw.random() * (0.01 if dense else 0.2)))
    rows += [("A-x", rows[3][1], rows[3][1] + dt.timedelta(days=3), *rows[3][3:]), ("B-1", None, start, 49.9, -120.0), ("B-2", start, None, 49.9, -120.0)]
    found = {r[0]: tuple(r)[1:] for r in follow_on_accidents(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = all_pairs(rows)
    assert found.keys() == want.keys() and len(want) > 300
    for i, (primaries, first, minutes, distance) in want.items():
        assert found[i][:2] == (primaries, first) and math.isclose(found[i][2], minutes) and math.isclose(found[i][3], distance, abs_tol=1e-9)


def test_spans_are_not_copied_to_every_task(spark):
    begin = "timestamp_ntz'2020-01-01 00:00:00' + make_dt_interval(0, cast(id as int)"
    table = spark.range(9).selectExpr("cast(id as string) as id", "1.0d as start_lat", "1.0d as start_lng", f"{begin}) as start_time", f"{begin} + 5) as end_time")
    plan = follow_on_accidents(table)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
