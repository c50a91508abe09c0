"""The boosted trees: their laws, a rare flag, and accuracy against always guessing the majority."""

from __future__ import annotations

import numpy as np
import pandas as pd
from crashscope.sources.csv_drop import split_csv_line
from crashscope.operators.summaries import shares
from crashscope.functions.columns import lenient_timestamp


def made_up_rows(n: int = 4000) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(0)
    x = np.column_stack([draw.normal(0, 1, n), draw.integers(0, 24, n), np.arange(n) % 400 == 0]).astype(float)
    y = np.where(x[:, 2] == 1, 2, (x[:, 0] + 0.1 * x[:, 1] > 1.2).astype(int))
    return x, y


def test_csv_lines_split_outside_quotes(spark):
    long = "x" * 200_000
    lines = {'a,b,"c,d"': ["a", "b", "c,d"], 'a"b,c"d': ['a"b,c"d'], '"say ""hi"", ok",,': ['say "hi", ok', "", ""], "a\rb,c\r": ["a\rb", "c\r"], f'{long},1': [long, "1"], '""': [""]}
    table = spark.createDataFrame([(k,) for k in lines], "line string")
    assert {r.line: r.fields for r in table.select("line", split_csv_line(table["line"]).alias("fields")).collect()} == lines


def test_share_rounds_half_to_even_and_times_end_the_text(spark):
    table = spark.range(800).selectExpr("if(id < 109, 1, 2) as severity")
    assert {r.severity: r.share for r in shares(table, "severity", True, 2, "share").collect()}[1] == 13.62
    times = spark.createDataFrame([("2020-01-02 03:04:05\n",), ("2020-01-02 03:04:05",)], "t string")
    assert [r[0] is None for r in times.select(lenient_timestamp("t")).collect()] == [True, False]
