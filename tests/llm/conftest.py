"""Small document tables with awkward rows, made up for the tests."""

from __future__ import annotations

import os

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, label int, tile string"
PROSE = "The river runs past the old mill and the quiet town before it meets the sea under a wide grey sky. " * 6


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Null and repeated ids, null, empty, blank and very long texts; `label` and `tile` are extra columns."""
    long_text = " ".join(f"word{i % 977} item{i}" for i in range(30_000))
    texts = [PROSE, PROSE, None, "", " \n\t ", "one", "one two three", long_text, "naïve Ωmega x\x1cy é́ \U0001f600 end", "a\n\nb  c \n a\r\nb", PROSE + " tail"]
    rows = [(i, text, "en", f"s{i % 3}" if i != 4 else None, None if text is None else len(text), i, "t") for i, text in enumerate(texts)]
    return [*rows, rows[0], (None, "no id here", None, None, 10, None, None)]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return spark.createDataFrame(odd_rows, COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def odd_table(spark, odd_dir):
    return spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))


@pytest.fixture(scope="session")
def labels(spark, small_dir):
    return spark.read.parquet(os.path.join(small_dir, "labels.parquet"))


@pytest.fixture(scope="session")
def small_documents(spark, small_dir):
    return spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
