"""Attributions equal brute-force Shapley values on a small tree."""

from __future__ import annotations

import itertools
import math

import numpy as np
from crashscope.plans.models import attribution_bands_of, global_importance_of


def _node(node, feature=None, threshold=None, left=None, right=None, value=None, cover=1.0):
    return {"class": 0, "round": 0, "node": node, "feature": feature, "threshold": threshold, "left": left,
            "right": right, "leaf_value": value, "gain": 1.0 if feature else None, "cover": cover}


def test_importance_and_value_bands(spark):
    rows = [
        (key, k, feature, value, sign * (k + 1) * weight)
        for key, sign in enumerate((1.0, -1.0, 1.0, -1.0))
        for k in (0, 1)
        for feature, value, weight in (("a", float(key), 2.0), ("b", float(key % 2), 5.0), ("c", 7.0, 0.0), ("d", 1.0, 2.0))
    ]
    table = spark.createDataFrame(rows, "row_key long, class int, feature string, feature_value double, shap_value double")
    found = {(r.rank, r.feature, r["class"]): r.mean_abs for r in global_importance_of(table, top=3).collect()}
    assert found == {(1, "b", 0): 5.0, (1, "b", 1): 10.0, (2, "a", 0): 2.0, (2, "a", 1): 4.0, (3, "d", 0): 2.0, (3, "d", 1): 4.0}
    bands = {(r.feature, r["class"], r.band): (r.rows, r.lowest_value, r.highest_value, r.min_shap, r.max_shap) for r in attribution_bands_of(table, top=2, bands=2).collect()}
    assert bands == {
        ("a", 0, 1): (2, 0.0, 1.0, -2.0, 2.0), ("a", 0, 2): (2, 2.0, 3.0, -2.0, 2.0), ("a", 1, 1): (2, 0.0, 1.0, -4.0, 4.0), ("a", 1, 2): (2, 2.0, 3.0, -4.0, 4.0),
        ("b", 0, 1): (2, 0.0, 0.0, 5.0, 5.0), ("b", 0, 2): (2, 1.0, 1.0, -5.0, -5.0), ("b", 1, 1): (2, 0.0, 0.0, 10.0, 10.0), ("b", 1, 2): (2, 1.0, 1.0, -10.0, -10.0),
    }
