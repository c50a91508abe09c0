"""Loading accident releases from CSV files on disk.

A record may span several lines, and files may order their columns differently: every file's own header
says which column is which. Files with equal headers are read together, each file by one task, so a large
release should come in many files.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashscope.schema import ACCIDENT_FIELDS, ACCIDENT_SCHEMA, CSV_HEADER_NAMES, MISSING_TOKENS


def load_csv_release(spark: SparkSession, path: str) -> DataFrame:
    """One typed accident record per CSV record of a file, or of all files in a folder; repeats are kept.

    Empty fields and the usual words for a missing value become null in every column. Other text stays as
    it is: case, outer spaces, line breaks and backslashes. Numbers and flags that can't be read become
    null. Header names that aren't accident columns are ignored, and columns that a file lacks are null.
    """
    by_header = defaultdict(list)
    for file, header in headers_of_files(spark, path).items():
        by_header[header].append(file)
    parts = [_read_alike(spark, files, header) for header, files in sorted(by_header.items())]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], ACCIDENT_SCHEMA)


def headers_of_files(spark: SparkSession, path: str) -> dict[str, tuple[str, ...]]:
    """The column names in the first line of each file. Only the beginning of a file is read for it."""
    files = [unquote(file) for file in spark.read.text(path).inputFiles()]

    def header(file: str) -> tuple[str, ...]:
        first = spark.read.text(file).head()
        return tuple(next(csv.reader([first.value.removeprefix("\ufeff")]), [])) if first else ()

    with ThreadPoolExecutor(16) as pool:
        return dict(zip(files, pool.map(header, files)))


def _read_alike(spark: SparkSession, files: list[str], header: tuple[str, ...]) -> DataFrame:
    """Records of files that share a header."""
    places = {CSV_HEADER_NAMES.get(name, name): f"c{i}" for i, name in reversed(list(enumerate(header)))}
    fields = ", ".join(f"c{i} string" for i in range(len(header))) or "c0 string"
    rows = spark.read.csv(
        files, schema=fields, header=True, multiLine=True, quote='"', escape='"', encoding="UTF-8",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, mode="PERMISSIVE",
    )
    return rows.select(*[_typed(F.col(places[name]) if name in places else F.lit(None), kind).alias(name) for name, kind in ACCIDENT_FIELDS])


def _typed(field: Column, kind: str) -> Column:
    present = F.when(~field.isin(MISSING_TOKENS), field).cast("string")
    return present.try_cast("double").try_cast("int") if kind == "int" else present.try_cast(kind)
