"""Edge cases of the operators on small rows built here, checked against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashscope.functions.columns import duration_minutes, lenient_timestamp, place_label, time_of_day
from crashscope.operators import clean as C
from crashscope.operators.modelprep import split_quotas, stratified_split
from crashscope.operators.quantiles import exact_percentiles, long_values
from crashscope.operators.sampling import seeded_sample
from crashscope.operators.summaries import histogram, weekday_counts
from crashscope.sources import csv_drop, merge
from crashscope.schema import ACCIDENT_COLUMNS


def test_lenient_time_parse(spark):
    rows = ["2020-01-02 03:04:05", "junk", "2020-02-30 00:00:00", "2020-01-02 03:04:05.000000000",
            "24:10:00", "", None, "2020-01-02 03:04:05.1234567"]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in rows], "s string").select(lenient_timestamp("s")).collect()]
    assert got == [dt.datetime(2020, 1, 2, 3, 4, 5), None, None, dt.datetime(2020, 1, 2, 3, 4, 5), None, None, None,
                   dt.datetime(2020, 1, 2, 3, 4, 5, 123456)]


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(7)
    data = {"a": [rng.choice([1.0, 2.0, 3.0, 10.0, 2.5]) for _ in range(301)],
            "b": [rng.gauss(0, 1e6) for _ in range(200)],
            "c": [5.0] * 50 + [1e308, -1e308]}
    rows = [(k, v) for k, vs in data.items() for v in vs]
    df = spark.createDataFrame(rows, "k string, v double")
    got = exact_percentiles(df, "k", "v", [0.25, 0.5, 0.75])
    for k, vs in data.items():
        want = np.quantile(np.array(vs), [0.25, 0.5, 0.75], method="linear")
        assert got[k][0] == len(vs)
        for g, w in zip(got[k][1], want):
            assert math.isclose(g, w, rel_tol=1e-12, abs_tol=1e-9)


def test_median_and_mode_fill(spark):
    df = spark.createDataFrame(
        [(1.0, "b", None), (2.0, "a", None), (3.0, "b", None), (10.0, "a", None), (None, None, None),
         (float("nan"), None, None)],
        "x double, s string, z string",
    )
    med = C.median_fill_values(df, ["x"])
    assert med == {"x": 2.5}
    modes = C.string_modes(df, ["s", "z"])
    assert modes == {"s": "a", "z": "Unknown"}
    filled = C.fill_with(df, med).collect()
    assert [r["x"] for r in filled] == [1.0, 2.0, 3.0, 10.0, 2.5, 2.5]


def test_bounding_box_and_dedupe(spark):
    df = spark.createDataFrame(
        [("A-1", 24.0, -130.0), ("A-2", 50.0, -65.0), ("A-3", 23.99, -100.0), ("A-4", None, -100.0),
         ("A-5", float("nan"), -100.0)], "id string, start_lat double, start_lng double")
    assert sorted(r["id"] for r in C.bounding_box(df).collect()) == ["A-1", "A-2"]
    dup = spark.createDataFrame([("A-9", 1.0, "x"), ("A-3", 1.0, "x"), ("A-5", None, None), ("A-4", None, None),
                                 ("A-4", None, None)], "id string, v double, t string")
    got = sorted((r["id"], r["copies"]) for r in C.duplicate_groups(dup).collect())
    assert got == [("A-3", 2), ("A-4", 3)]


def test_feature_scalars(spark):
    df = spark.createDataFrame(
        [(None, "Miami", "FL", 5, "2020-01-01 00:00:00", "2020-01-01 00:01:30"),
         (None, None, None, 6, "2020-01-01 00:00:00", "2019-12-31 23:59:00"),
         ("Main St ", "x", "y", None, "2020-01-01 00:00:00", None)],
        "street string, city string, state string, h int, s string, e string",
    )
    out = df.select(
        place_label("street", "city", "state").alias("p"), time_of_day(F.col("h")).alias("t"),
        duration_minutes(lenient_timestamp("s"), lenient_timestamp("e")).alias("d"),
    ).collect()
    assert [r["p"] for r in out] == [", Miami, FL", ", , ", "Main St , x, y"]
    assert [r["t"] for r in out] == ["Night", "Morning", "Night"]
    assert [r["d"] for r in out] == [1.5, 0.0, None]


def test_histogram_and_weekdays(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,)], "v double")
    assert [r["accidents"] for r in histogram(df, "v", 2).collect()] == [1, 2]
    const = histogram(spark.createDataFrame([(3.0,), (3.0,)], "v double"), "v", 1).collect()
    assert (const[0]["bin_start"], const[0]["bin_end"], const[0]["accidents"]) == (2.5, 3.5, 2)
    days = weekday_counts(spark.createDataFrame([("Monday",), ("Monday",), (None,)], "day_of_week string")).collect()
    assert len(days) == 7 and days[0]["accidents"] == 2 and days[6]["accidents"] is None


def _brute_dbscan(points, eps, min_samples):
    def hav(a, b):
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        dphi, dl = p2 - p1, math.radians(b[2]) - math.radians(a[2])
        h = math.sin(dphi / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))

    nb = {p[0]: [q[0] for q in points if p[0] == q[0] or hav(p, q) <= eps] for p in points}
    core = {k for k, v in nb.items() if len(v) >= min_samples}
    label = {}
    for c in sorted(core):
        if c in label:
            continue
        stack, comp = [c], set()
        while stack:
            x = stack.pop()
            if x in comp:
                continue
            comp.add(x)
            stack += [y for y in nb[x] if y in core and y not in comp]
        for x in comp:
            label[x] = min(comp)
    order = {m: i for i, m in enumerate(sorted(set(label.values())))}
    out = {}
    for p in points:
        k = p[0]
        if k in core:
            out[k] = (order[label[k]], True)
        else:
            cl = [order[label[q]] for q in nb[k] if q in core]
            out[k] = (min(cl) if cl else -1, False)
    return out


def test_seeded_sample_is_exact_and_stable(spark):
    df = spark.createDataFrame([(f"A-{i}", float(i), 0.0) for i in range(500)], "id string, start_lat double, start_lng double")
    a = sorted(r["id"] for r in seeded_sample(df, 37, 42).collect())
    b = sorted(r["id"] for r in seeded_sample(df.repartition(7), 37, 42).collect())
    assert len(a) == 37 and a == b
    assert len(seeded_sample(df, 1000, 42).collect()) == 500


def test_stratified_split_quotas(spark):
    assert split_quotas({0: 80, 1: 15, 2: 5}) == {0: 16, 1: 3, 2: 1}
    rows = [(i, c) for c, n in [(0, 80), (1, 15), (2, 5)] for i in range(c * 1000, c * 1000 + n)]
    df = spark.createDataFrame(rows, "row_key long, label int")
    out = stratified_split(df)
    tests = {r["label"]: r["n"] for r in out.where("split = 'test'").groupBy("label").agg(F.count("*").alias("n")).collect()}
    assert tests == {0: 16, 1: 3, 2: 1}
    again = stratified_split(df.repartition(5)).where("split = 'test'").select("row_key").collect()
    assert sorted(r[0] for r in again) == sorted(r[0] for r in out.where("split = 'test'").select("row_key").collect())


def test_csv_parsing(spark):
    header = ",".join(["ID", "Severity", "Description", "Temperature(F)", "Amenity"])
    # Made-up delivered lines for the test: quoting, missing tokens, bad values, short lines.
    lines = [
        ("f1.csv", 1, header),
        ("f1.csv", 2, 'A-1,2,"Crash, ""big"" one",NA,True'),
        ("f1.csv", 3, "A-2,3,plain,high,False"),
        ("f1.csv", 4, "A-3,3,short"),
        ("f1.csv", 5, ""),
        ("f1.csv", 6, 'A-1,2,"Crash, ""big"" one",NA,True'),
        ("f2.csv", 1, ",".join(["Severity", "ID", "Amenity", "Description", "Temperature(F)"])),
        ("f2.csv", 2, "4,A-4,N/A,x,1.5e1"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    bad = sorted((r["file_name"], r["line_no"], r["reason"]) for r in csv_drop.quarantine(df).collect())
    assert bad == [("f1.csv", 3, "bad_value"), ("f1.csv", 4, "field_count")]
    recs = {r["id"]: r for r in csv_drop.typed_records(df).collect()}
    assert set(recs) == {"A-1", "A-4"}
    assert recs["A-1"]["description"] == 'Crash, "big" one' and recs["A-1"]["temperature_f"] is None
    assert recs["A-1"]["line_no"] == 2 and recs["A-1"]["amenity"] is True
    assert recs["A-4"]["severity"] == 4 and recs["A-4"]["temperature_f"] == 15.0 and recs["A-4"]["amenity"] is None


def _record(i, **kw):
    base = {c: None for c in ACCIDENT_COLUMNS}
    base.update(id=f"A-{i}", severity=2, state="CA")
    base.update(kw)
    return base


def test_upsert_merge_order(spark):
    from crashscope.schema import ACCIDENT_SCHEMA

    base = spark.createDataFrame([_record(1), _record(2), _record(3)], ACCIDENT_SCHEMA)
    ups = [
        {"update_id": 5, "action": "upsert", "revised_at": dt.datetime(2023, 1, 1), **_record(1, severity=4)},
        {"update_id": 3, "action": "delete", "revised_at": dt.datetime(2024, 1, 1), **_record(1, severity=None, state=None)},
        {"update_id": 4, "action": "delete", "revised_at": dt.datetime(2023, 1, 1), **_record(2, severity=None, state=None)},
        {"update_id": 6, "action": "upsert", "revised_at": dt.datetime(2023, 1, 1), **_record(9, severity=1)},
        {"update_id": 7, "action": "delete", "revised_at": dt.datetime(2023, 1, 1), **_record(8, severity=None, state=None)},
    ]
    schema = "update_id long, action string, revised_at timestamp_ntz, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in ACCIDENT_SCHEMA)
    upd = spark.createDataFrame([tuple(u[c] for c in ["update_id", "action", "revised_at", *ACCIDENT_COLUMNS]) for u in ups * 2], schema)
    got = {r["id"]: r["severity"] for r in merge.apply_updates(base, upd).collect()}
    assert got == {"A-1": 4, "A-3": 2, "A-9": 1}


@pytest.mark.parametrize("quantile_cols", [["severity", "start_lat"]])
def test_long_values_drop_missing(spark, quantile_cols):
    df = spark.createDataFrame([(1, float("nan")), (None, 2.0)], "severity int, start_lat double")
    assert sorted(tuple(r) for r in long_values(df, quantile_cols).collect()) == [("severity", 1.0), ("start_lat", 2.0)]
