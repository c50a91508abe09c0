"""Parsing delivered CSV files that arrive as (file_name, line_no, line) rows.

Each line is split on commas outside double quotes (doubled inner quotes
unescaped). Fields map to record columns through each file's own header (joined by
file name, so column order may differ between files), and each number or
flag field is checked before it is cast. Invalid lines go to quarantine
with a reason; valid lines become typed accident records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashscope.schema import ACCIDENT_COLUMNS, ACCIDENT_TYPES, CSV_HEADER_NAMES, MISSING_TOKENS

DOUBLE_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
INT_TEXT = r"^[+-]?\d+$"


def split_csv_line(line: Column) -> Column:
    """Fields of a CSV line: commas outside double quotes separate, doubled quotes unescape.

    Between quote marks, every other stretch lies outside quotes. Commas there become line breaks, which
    a line never contains, and the line is split on those.
    """
    stretches = F.transform(F.split(line, '"', -1), lambda s, i: F.when(i % 2 == 0, F.replace(s, F.lit(","), F.lit("\n"))).otherwise(s))
    quoted = lambda f: (F.length(f) > 1) & f.startswith('"') & f.endswith('"')
    inner = lambda f: F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.transform(F.split(F.array_join(stretches, '"'), "\n", -1), lambda f: F.when(quoted(f), inner(f)).otherwise(f))


def with_fields(df: DataFrame, line: str, out: str) -> DataFrame:
    """Add the fields of a CSV text column."""
    keep = [c for c in df.columns if c != line]
    return df.select(*keep, split_csv_line(F.col(line)).alias(out))


def headers(lines: DataFrame) -> DataFrame:
    """Each file's header: record column names (unknown names kept as given), width, and the
    1-based position of every record column in it (0 when absent), computed once per file."""
    mapping = F.create_map(*[x for k, v in CSV_HEADER_NAMES.items() for x in (F.lit(k), F.lit(v))])
    first = lines.where(F.col("line_no") == 1).select("file_name", "line")
    h = with_fields(first, "line", "_names").select(
        "file_name", F.transform("_names", lambda x: F.coalesce(mapping[x], x)).alias("header")
    )
    names = F.array(*[F.lit(c) for c in ACCIDENT_COLUMNS])
    positions = F.transform(names, lambda c: F.array_position(F.col("header"), c).cast("int"))
    return h.dropDuplicates(["file_name"]).select(
        "file_name", "header", F.size("header").alias("width"), positions.alias("positions")
    )


def header_problems(lines: DataFrame) -> DataFrame:
    """Files whose header names an unknown column or misses a known one."""
    known = F.array(*[F.lit(c) for c in ACCIDENT_COLUMNS])
    h = headers(lines)
    return h.select(
        "file_name",
        F.array_except("header", known).alias("unknown"),
        F.array_except(known, "header").alias("missing"),
    ).where((F.size("unknown") > 0) | (F.size("missing") > 0))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty data line with its raw field values by column name and a validity reason.

    Columns: file_name, line_no, reason (null when valid) and `vals`, the
    field text per record column in record order (missing tokens already null).
    """
    data = lines.where((F.col("line_no") != 1) & (F.col("line") != ""))
    h = headers(lines)
    j = with_fields(data.join(h, "file_name").select("file_name", "line_no", "width", "positions", "line"), "line", "fields")
    missing = F.array(*[F.lit(t) for t in MISSING_TOKENS])
    kinds = F.array(*[F.lit(ACCIDENT_TYPES[c]) for c in ACCIDENT_COLUMNS])
    j = j.select("file_name", "line_no", "positions", "fields", (F.size("fields") == F.col("width")).alias("_ok"))
    picked = F.transform(
        "positions",
        lambda p: F.when(F.col("_ok") & (p > 0), F.element_at(F.col("fields"), F.greatest(p, F.lit(1)))),
    )
    vals = F.transform(picked, lambda v: F.when(~F.array_contains(missing, v), v))
    j = j.select("file_name", "line_no", "_ok", vals.alias("vals"))

    def wrong(field):
        v, k = field["v"], field["k"]
        return v.isNotNull() & (
            ((k == "double") & ~v.rlike(DOUBLE_TEXT))
            | ((k == "int") & (~v.rlike(INT_TEXT) | v.try_cast("int").isNull()))
            | ((k == "boolean") & ~v.isin("True", "False"))
        )

    bad = F.exists(F.zip_with("vals", kinds, lambda v, k: F.struct(v.alias("v"), k.alias("k"))), wrong)
    reason = F.when(~F.col("_ok"), "field_count").when(bad, "bad_value")
    return j.select("file_name", "line_no", reason.alias("reason"), "vals")


def quarantine(lines: DataFrame) -> DataFrame:
    """Non-empty data lines that cannot become records, with 'field_count' or 'bad_value'."""
    return parse_lines(lines).where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


def typed_records(lines: DataFrame) -> DataFrame:
    """Valid lines as typed accident records, one per id (the smallest file name and line number wins).

    The choice per id is a `min_by` aggregation, which combines partially
    inside each task, so a line repeated many times never piles up in one task.
    """
    p = parse_lines(lines).where(F.col("reason").isNull())
    typed = []
    for i, c in enumerate(ACCIDENT_COLUMNS):
        t = ACCIDENT_TYPES[c]
        v = F.col("vals")[i]
        if t == "boolean":
            typed.append((v == "True").alias(c))
        elif t in ("double", "int"):
            typed.append(v.cast(t).alias(c))
        else:
            typed.append(v.alias(c))
    rows = p.select("file_name", "line_no", *typed)
    best = rows.groupBy("id").agg(
        F.min_by(F.struct(*[F.col(c) for c in ["file_name", "line_no"] + ACCIDENT_COLUMNS]),
                 F.struct("file_name", "line_no")).alias("r")
    )
    return best.select(*[F.col(f"r.{c}").alias(c) for c in ["file_name", "line_no"] + ACCIDENT_COLUMNS])
