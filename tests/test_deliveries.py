"""New deliveries: drift against a direct computation, changes between versions, and predictions of unseen records."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from crashscope.operators.drift import drift_by_column
from crashscope.operators.risk import relative_risks
from crashscope.operators.versions import changes_by_group
from crashscope.plans import deliveries
from crashscope.schema import ACCIDENT_COLUMNS
from crashscope.sources import csv_drop, merge
from crashscope.sources.sinks import read_written
from crashscope.sources.tables import read_accidents, read_csv_lines, read_updates
from oracle import normalise


def plain_distance(new: list, base: list) -> float | None:
    present = lambda values: [v for v in values if v is not None and v == v]
    new, base = present(new), present(base)
    if not new or not base:
        return None
    if isinstance(new[0], float):
        return max(abs(np.mean(np.array(new) <= x) - np.mean(np.array(base) <= x)) for x in new + base)
    return sum(abs(new.count(v) / len(new) - base.count(v) / len(base)) for v in set(new + base)) / 2


def test_drift_equals_direct_computation(spark):
    draw = random.Random(3)
    kinds = {"x": "double", "heavy": "double", "lone": "double", "word": "string", "flag": "boolean"}

    def rows(n: int, file: str, shift: float) -> list[tuple]:
        some = lambda v: None if draw.random() < 0.1 else v
        heavy = lambda: 0.0 if draw.random() < 0.6 else draw.choice([-1.0, 2.0, shift, math.nan])
        return [(file, some(draw.gauss(shift, 1)), some(heavy()), None if file != "b" else 1.0, some(draw.choice("abcA ") + str(int(shift))[:1]), some(draw.random() < 0.3 + shift / 9)) for _ in range(n)]

    schema = "file_name string, " + ", ".join(f"{c} {k}" for c, k in kinds.items())
    base, new = rows(400, "base", 0.0), rows(150, "a", 0.5) + rows(90, "b", 3.0) + rows(1, "c", 50.0)
    new += [("same", *r[1:]) for r in base]
    found = drift_by_column(spark.createDataFrame(new, schema).repartition(3), spark.createDataFrame(base, schema).drop("file_name"), kinds).collect()
    assert len(found) == 4 * len(kinds)
    for r in found:
        at = 1 + list(kinds).index(r.column_name)
        here, there = [x[at] for x in new if x[0] == r.file_name], [x[at] for x in base]
        missing = lambda values: sum(v is None or v != v for v in values) / len(values)
        assert math.isclose(r.missing_share, missing(here)) and math.isclose(r.base_missing_share, missing(there))
        want = plain_distance(here, there)
        assert r.distance is None if want is None else math.isclose(r.distance, want, abs_tol=1e-12), (r, want)


def test_changes_between_versions(spark):
    schema = "id string, state string, a double, b double"
    before = [("same", "CA", 1.0, math.nan), ("moved", "CA", 1.0, None), ("gone", None, None, None), ("swapped", "TX", None, 2.0), ("null", None, 1.0, 1.0)]
    after = [("same", "CA", 1.0, math.nan), ("moved", "TX", 1.0, None), ("new", "NV", 0.0, 0.0), ("swapped", "TX", 2.0, None), ("null", None, 1.0, 1.0)]
    found = changes_by_group(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema), ["id", "state", "a", "b"], ["state"])
    assert {tuple(r) for r in found.collect()} == {("CA", 2, 1, 0, 1, 0), ("TX", 1, 2, 1, 0, 1), ("NV", 0, 1, 1, 0, 0), (None, 2, 1, 0, 1, 0)}


def test_release_refresh(spark, small_dir, tmp_path):
    root = str(tmp_path)
    report = sorted(map(tuple, deliveries.release_refresh_job(spark, small_dir, root).collect()), key=str)
    assert all(after == before + arrived - departed and revised <= before for *_, before, after, arrived, departed, revised in report)
    current, enriched = read_written(spark, "accidents_current", root), read_written(spark, "accidents_enriched", root)
    old = read_accidents(spark, small_dir)
    records = old.unionByName(csv_drop.typed_records(read_csv_lines(spark, small_dir)).select(*ACCIDENT_COLUMNS))
    wanted = merge.apply_updates(records, read_updates(spark, small_dir))
    content_now = normalise(current.collect())
    assert content_now == normalise(wanted.collect())
    assert sum(r[4] for r in report) == current.count() and sum(r[3] for r in report) == old.select("id").distinct().count()
    was, now = ({tuple(r[:1]): normalise([r])[0] for r in table.collect()} for table in (old, current))
    changed = sum(was[i] != now[i] for i in was.keys() & now.keys())
    moved = sum(r[5] for r in report) - len(now.keys() - was.keys())
    assert sum(r[7] for r in report) == changed - moved and enriched.count() > 0
    assert sorted(map(tuple, deliveries.release_refresh_job(spark, small_dir, root).collect()), key=str) == report
    assert normalise(read_written(spark, "accidents_current", root).collect()) == content_now


def test_mean_relative_risk_is_one(spark):
    table = spark.range(60).selectExpr("if(id < 45, 1, 0) as is_severe", "cast(id % 4 as int) as severity", "id % 7 as hour", "id % 5 > 1 as stop", "if(id % 3 = 0, null, 'x') as light")
    rows = relative_risks(table, ["hour", "stop", "light"]).collect()
    for factor in ("hour", "stop"):
        own = [r for r in rows if r.factor == factor]
        assert sum(r.accidents for r in own) == 60 and math.isclose(sum(r.accidents * r.relative_risk for r in own), 60)
    assert {r.value for r in rows if r.factor == "stop"} == {"true", "false"} and [r.accidents for r in rows if r.factor == "light"] == [40]
    assert all(r.relative_risk is None for r in relative_risks(table.withColumn("is_severe", F.lit(0)), ["hour"]).collect())
    assert relative_risks(table.limit(0), ["hour"]).collect() == []
