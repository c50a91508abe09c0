"""Reference SQL (DuckDB dialect) for the cleaned and enriched accident tables.

These statements restate what the Spark code computes in plain SQL over a
view named `accidents`; the tests run them in DuckDB and compare results.
They are built from the same column lists as the Spark code.
"""

from __future__ import annotations

from crashscope.schema import ACCIDENT_FIELDS, UNUSED_COLUMNS

TIME_PATTERN_SQL = r"'\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?'"


def parse_time_sql(col: str) -> str:
    """Lenient time parse: pattern check, then try-cast with the fraction cut to microseconds."""
    return (
        f"CASE WHEN regexp_full_match({col}, {TIME_PATTERN_SQL}) "
        f"THEN try_cast(substr({col}, 1, 26) AS TIMESTAMP) END"
    )


def _kept_fields() -> list[tuple[str, str]]:
    return [(n, t) for n, t in ACCIDENT_FIELDS if n not in UNUSED_COLUMNS]


def cleaned_ctes(bbox: bool = False) -> str:
    """CTEs ending in `cleaned`: parse, drop, median and mode fills, optional box, distinct."""
    kept = _kept_fields()
    parsed_cols = []
    for n, t in kept:
        parsed_cols.append(f"{parse_time_sql(n)} AS {n}" if n in ("start_time", "end_time") else n)
    numeric = [n for n, t in kept if t in ("double",)]
    med_exprs = ["quantile_cont(CAST(severity AS DOUBLE), 0.5) FILTER (WHERE severity IS NOT NULL) AS m_severity"]
    med_exprs += [f"quantile_cont({n}, 0.5) FILTER (WHERE {n} IS NOT NULL AND NOT isnan({n})) AS m_{n}" for n in numeric]
    strings = [n for n, t in kept if t == "string" and n not in ("start_time", "end_time")]
    flags = [n for n, t in kept if t == "boolean"]
    mode_exprs = []
    for n in strings:
        mode_exprs.append(
            f"coalesce((SELECT {n} FROM parsed WHERE {n} IS NOT NULL GROUP BY {n} ORDER BY count(*) DESC, {n} ASC LIMIT 1), 'Unknown') AS o_{n}"
        )
    for n in flags:
        mode_exprs.append(
            f"(SELECT {n} FROM parsed WHERE {n} IS NOT NULL GROUP BY {n} ORDER BY count(*) DESC, {n} ASC LIMIT 1) AS o_{n}"
        )
    filled = []
    for n, t in kept:
        if n == "severity":
            filled.append("coalesce(severity, CAST(trunc(m_severity) AS INTEGER)) AS severity")
        elif t == "double":
            filled.append(f"coalesce(CASE WHEN isnan({n}) THEN NULL ELSE {n} END, m_{n}) AS {n}")
        elif n in strings or n in flags:
            filled.append(f"coalesce({n}, o_{n}) AS {n}")
        else:
            filled.append(n)
    box = (
        "WHERE start_lat BETWEEN 24 AND 50 AND start_lng BETWEEN -130 AND -65 "
        "AND NOT isnan(start_lat) AND NOT isnan(start_lng)"
        if bbox
        else ""
    )
    return (
        f"parsed AS (SELECT {', '.join(parsed_cols)} FROM accidents),\n"
        f"medians AS (SELECT {', '.join(med_exprs)} FROM parsed),\n"
        f"modes AS (SELECT {', '.join(mode_exprs)}),\n"
        f"filled AS (SELECT {', '.join(filled)} FROM parsed, medians, modes),\n"
        f"cleaned AS (SELECT DISTINCT * FROM filled {box})"
    )


ENRICH_SELECT = """
SELECT *,
  CAST(hour(start_time) AS INTEGER) AS hour,
  dayname(start_time) AS day_of_week,
  CAST(month(start_time) AS INTEGER) AS month,
  CAST(year(start_time) AS INTEGER) AS year,
  CASE WHEN isodow(start_time) >= 6 THEN 1 ELSE 0 END AS is_weekend,
  coalesce(street, '') || ', ' || coalesce(city, '') || ', ' || coalesce(state, '') AS place,
  CASE WHEN date_diff('microsecond', start_time, end_time) < 0 THEN 0.0
       ELSE date_diff('microsecond', start_time, end_time) / 60000000.0 END AS duration_min,
  CASE WHEN hour(start_time) >= 6 AND hour(start_time) < 12 THEN 'Morning'
       WHEN hour(start_time) >= 12 AND hour(start_time) < 17 THEN 'Afternoon'
       WHEN hour(start_time) >= 17 AND hour(start_time) < 21 THEN 'Evening'
       ELSE 'Night' END AS time_of_day,
  CASE WHEN severity >= 3 THEN 1 ELSE 0 END AS is_severe
FROM cleaned
"""


def enriched_with(bbox: bool = False) -> str:
    """A WITH clause ending in the `enriched` CTE; append a SELECT over `enriched`."""
    return f"WITH {cleaned_ctes(bbox)},\nenriched AS ({ENRICH_SELECT})\n"


CLEANED_TABLE_SQL = f"WITH {cleaned_ctes()}\nSELECT * FROM cleaned"
ENRICHED_TABLE_SQL = enriched_with() + "SELECT * FROM enriched"

# Raw records with the start time parsed and its calendar parts, one row per delivered row.
RAW_CALENDAR_CTE = f"""raw_cal AS (
  SELECT *, {parse_time_sql('start_time')} AS ts,
         CAST(year({parse_time_sql('start_time')}) AS INTEGER) AS yr
  FROM accidents)"""
