"""Profiling, cleaning and feature queries over the delivered accident records.

Each query takes a session and the folder holding the delivered tables and
returns a DataFrame. Table-building queries also write their table under
the output root, replacing any earlier copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashscope.functions.columns import (
    day_name,
    duration_minutes,
    is_weekend,
    lenient_timestamp,
    place_label,
    severe_flag,
    time_of_day,
)
from crashscope.operators import clean as C
from crashscope.operators.features import enrich
from crashscope.operators.profile import describe, missing_profile, shape_schema
from crashscope.operators.quantiles import column_medians
from crashscope.operators.station_weather import WEATHER_COLUMNS, fill_from_station
from crashscope.plans.reference_sql import (
    CLEANED_TABLE_SQL,
    ENRICHED_TABLE_SQL,
    parse_time_sql,
)
from crashscope.schema import (
    ACCIDENT_COLUMNS,
    ACCIDENT_FIELDS,
    NUMERIC_COLUMNS,
    TIME_TEXT_COLUMNS,
)
from crashscope.sources.sinks import stored
from crashscope.sources.tables import read_accidents, read_accidents_in_stored_order

TEXT_COLUMNS = [
    "source", "street", "city", "county", "state", "timezone", "wind_direction",
    "weather_condition", "sunrise_sunset", "civil_twilight", "nautical_twilight", "astronomical_twilight",
]


def distinct_ids(df: DataFrame) -> DataFrame:
    """One row per id. Rows sharing an id are equal, so any one stands for it.

    Deduplication aggregates partially inside each task, so a heavily
    repeated id is folded before the shuffle.
    """
    return df.dropDuplicates(["id"])


def cleaned(spark: SparkSession, data_dir: str, bbox: bool = False) -> DataFrame:
    return C.clean_accidents(read_accidents(spark, data_dir), bbox=bbox)


def enriched(spark: SparkSession, data_dir: str, bbox: bool = False) -> DataFrame:
    """The enriched accident table, derived from the delivered records."""
    return enrich(cleaned(spark, data_dir, bbox=bbox))


# ---- profiling -------------------------------------------------------------

def raw_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five stored records, unchanged, numbered 1-5 in stored order."""
    df = read_accidents_in_stored_order(spark, data_dir)
    first = df.where("_row_index < 5").orderBy("_file_path", "_row_index").limit(5)
    w = Window.orderBy("_file_path", "_row_index")
    return first.select(F.row_number().over(w).cast("int").alias("position"), *ACCIDENT_COLUMNS)


RAW_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER () AS INTEGER) AS position, {', '.join(ACCIDENT_COLUMNS)}
FROM (SELECT * FROM accidents LIMIT 5)
"""


def shape_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and column types before and after cleaning."""
    raw = read_accidents(spark, data_dir)
    return shape_schema({"raw": raw, "cleaned": C.clean_accidents(raw)})


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_profile(read_accidents(spark, data_dir))


def _missing_sql() -> str:
    parts = []
    for n, t in ACCIDENT_FIELDS:
        cond = f"{n} IS NULL OR isnan({n})" if t == "double" else f"{n} IS NULL"
        parts.append(f"SELECT '{n}' AS column_name, count(*) FILTER (WHERE {cond}) AS missing, count(*) AS n FROM accidents")
    union = "\nUNION ALL ".join(parts)
    return f"""
WITH m AS ({union}),
p AS (SELECT column_name, missing, round_even(missing * 100.0 / n, 2) AS missing_pct FROM m WHERE missing > 0)
SELECT CAST(row_number() OVER (ORDER BY missing_pct DESC, column_name) AS INTEGER) AS rank,
       column_name, missing, missing_pct FROM p
"""


MISSING_VALUE_PROFILE_SQL = _missing_sql()


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe(read_accidents(spark, data_dir), NUMERIC_COLUMNS)


def _describe_sql() -> str:
    parts = []
    for n in NUMERIC_COLUMNS:
        v = f"CAST({n} AS DOUBLE)"
        ok = f"{n} IS NOT NULL AND NOT isnan({v})"
        parts.append(
            f"SELECT '{n}' AS column_name, count({v}) FILTER (WHERE {ok}) AS count, "
            f"avg({v}) FILTER (WHERE {ok}) AS mean, stddev_samp({v}) FILTER (WHERE {ok}) AS std, "
            f"min({v}) FILTER (WHERE {ok}) AS min, "
            f"quantile_cont({v}, 0.25) FILTER (WHERE {ok}) AS q25, "
            f"quantile_cont({v}, 0.5) FILTER (WHERE {ok}) AS q50, "
            f"quantile_cont({v}, 0.75) FILTER (WHERE {ok}) AS q75, "
            f"max({v}) FILTER (WHERE {ok}) AS max FROM accidents"
        )
    return "\nUNION ALL ".join(parts)


DESCRIBE_NUMERIC_SQL = _describe_sql()


# ---- cleaning steps ----------------------------------------------------------

def lenient_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    df = distinct_ids(read_accidents(spark, data_dir).select("id", *TIME_TEXT_COLUMNS))
    return df.select("id", *[lenient_timestamp(c).alias(c) for c in TIME_TEXT_COLUMNS])


LENIENT_TIME_PARSE_SQL = f"""
SELECT DISTINCT id, {', '.join(f'{parse_time_sql(c)} AS {c}' for c in TIME_TEXT_COLUMNS)} FROM accidents
"""


def drop_unused_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.drop_unused(read_accidents(spark, data_dir))


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric gaps (null or NaN) filled with each column's exact median, as doubles."""
    df = read_accidents(spark, data_dir).select("id", *NUMERIC_COLUMNS)
    medians = column_medians(df, NUMERIC_COLUMNS)
    return C.fill_with(df, medians).select("id", *NUMERIC_COLUMNS)


def _median_sql() -> str:
    meds = ", ".join(
        f"quantile_cont(CAST({n} AS DOUBLE), 0.5) FILTER (WHERE {n} IS NOT NULL AND NOT isnan(CAST({n} AS DOUBLE))) AS m_{n}"
        for n in NUMERIC_COLUMNS
    )
    cols = ", ".join(
        f"coalesce(CASE WHEN isnan(CAST({n} AS DOUBLE)) THEN NULL ELSE CAST({n} AS DOUBLE) END, m_{n}) AS {n}"
        for n in NUMERIC_COLUMNS
    )
    return f"WITH m AS (SELECT {meds} FROM accidents) SELECT id, {cols} FROM accidents, m"


MEDIAN_IMPUTE_SQL = _median_sql()


def mode_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text gaps filled with each column's most frequent value (ties to the smallest)."""
    df = read_accidents(spark, data_dir).select("id", *TEXT_COLUMNS)
    modes = C.string_modes(df, TEXT_COLUMNS)
    return C.fill_modes(df, modes, {}).select("id", *TEXT_COLUMNS)


def _mode_sql() -> str:
    modes = ", ".join(
        f"coalesce((SELECT {n} FROM accidents WHERE {n} IS NOT NULL GROUP BY {n} ORDER BY count(*) DESC, {n} LIMIT 1), 'Unknown') AS o_{n}"
        for n in TEXT_COLUMNS
    )
    cols = ", ".join(f"coalesce({n}, o_{n}) AS {n}" for n in TEXT_COLUMNS)
    return f"WITH m AS (SELECT {modes}) SELECT id, {cols} FROM accidents, m"


MODE_IMPUTE_SQL = _mode_sql()


def station_weather_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather values of each accident, with gaps filled from the nearest observation at its weather station."""
    records = read_accidents(spark, data_dir).select("id", "airport_code", "weather_timestamp", *WEATHER_COLUMNS)
    return fill_from_station(C.parse_times(records.dropDuplicates(["id"])))


def bounding_box_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.bounding_box(read_accidents(spark, data_dir).select("id", "start_lat", "start_lng"))


BOUNDING_BOX_FILTER_SQL = """
SELECT id, start_lat, start_lng FROM accidents
WHERE start_lat BETWEEN 24 AND 50 AND start_lng BETWEEN -130 AND -65
  AND NOT isnan(start_lat) AND NOT isnan(start_lng)
"""


def full_row_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.duplicate_groups(read_accidents(spark, data_dir))


FULL_ROW_DEDUPE_SQL = f"""
SELECT min(id) AS id, count(*) AS copies FROM accidents
GROUP BY {', '.join(c for c in ACCIDENT_COLUMNS if c != 'id')}
"""


def complete_case_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.complete_cases(read_accidents(spark, data_dir).select("id", "start_lat", "start_lng"), ["start_lat", "start_lng"])


COMPLETE_CASE_FILTER_SQL = """
SELECT id, start_lat, start_lng FROM accidents
WHERE start_lat IS NOT NULL AND start_lng IS NOT NULL AND NOT isnan(start_lat) AND NOT isnan(start_lng)
"""


# ---- table builds --------------------------------------------------------------

def build_clean_table(spark: SparkSession, data_dir: str, name: str = "accidents_clean", root: str | None = None) -> DataFrame:
    """Clean the delivered records, report shapes, write the table and return it as written."""
    raw = read_accidents(spark, data_dir)
    written = stored(C.clean_accidents(raw), name, root)
    print(
        f"cleaning: {raw.count()} rows x {len(raw.columns)} columns -> "
        f"{written.count()} rows x {len(written.columns)} columns"
    )
    return written


def clean_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_clean_table(spark, data_dir)


CLEAN_TABLE_BUILD_SQL = CLEANED_TABLE_SQL


def build_enriched_table(spark: SparkSession, data_dir: str, name: str = "accidents_enriched",
                         root: str | None = None) -> DataFrame:
    """Write the enriched table partitioned by year (so year filters prune files) and return it."""
    return stored(enriched(spark, data_dir), name, root, partition_by=["year"])


def enriched_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_enriched_table(spark, data_dir)


ENRICHED_TABLE_BUILD_SQL = ENRICHED_TABLE_SQL


# ---- per-record features of the uncleaned records -----------------------------

def _per_id_start(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    df = distinct_ids(read_accidents(spark, data_dir).select("id", *cols))
    return df.withColumn("_start", lenient_timestamp("start_time")) if "start_time" in cols else df


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _per_id_start(spark, data_dir, "start_time")
    s = F.col("_start")
    return df.select("id", F.hour(s).alias("hour"), day_name(s).alias("day_of_week"),
                     F.month(s).alias("month"), F.year(s).alias("year"))


CALENDAR_PARTS_SQL = f"""
SELECT DISTINCT id, CAST(hour(t) AS INTEGER) AS hour, dayname(t) AS day_of_week,
       CAST(month(t) AS INTEGER) AS month, CAST(year(t) AS INTEGER) AS year
FROM (SELECT id, {parse_time_sql('start_time')} AS t FROM accidents)
"""


def weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _per_id_start(spark, data_dir, "start_time")
    return df.select("id", is_weekend("_start").alias("is_weekend"))


WEEKEND_FLAG_SQL = f"""
SELECT DISTINCT id, CASE WHEN isodow(t) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM (SELECT id, {parse_time_sql('start_time')} AS t FROM accidents)
"""


def place_label_query(spark: SparkSession, data_dir: str) -> DataFrame:
    df = distinct_ids(read_accidents(spark, data_dir).select("id", "street", "city", "state"))
    return df.select("id", place_label("street", "city", "state").alias("place"))


PLACE_LABEL_SQL = """
SELECT DISTINCT id, coalesce(street, '') || ', ' || coalesce(city, '') || ', ' || coalesce(state, '') AS place
FROM accidents
"""


def duration_minutes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    df = distinct_ids(read_accidents(spark, data_dir).select("id", "start_time", "end_time"))
    return df.select(
        "id", duration_minutes(lenient_timestamp("start_time"), lenient_timestamp("end_time")).alias("duration_min")
    )


DURATION_MINUTES_SQL = f"""
SELECT DISTINCT id,
  CASE WHEN date_diff('microsecond', s, e) < 0 THEN 0.0 ELSE date_diff('microsecond', s, e) / 60000000.0 END AS duration_min
FROM (SELECT id, {parse_time_sql('start_time')} AS s, {parse_time_sql('end_time')} AS e FROM accidents)
"""


def time_of_day_band(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _per_id_start(spark, data_dir, "start_time")
    return df.select("id", time_of_day(F.hour("_start")).alias("time_of_day"))


TIME_OF_DAY_BAND_SQL = f"""
SELECT DISTINCT id,
  CASE WHEN h >= 6 AND h < 12 THEN 'Morning' WHEN h >= 12 AND h < 17 THEN 'Afternoon'
       WHEN h >= 17 AND h < 21 THEN 'Evening' ELSE 'Night' END AS time_of_day
FROM (SELECT id, hour({parse_time_sql('start_time')}) AS h FROM accidents)
"""


def severe_flag_query(spark: SparkSession, data_dir: str) -> DataFrame:
    df = distinct_ids(read_accidents(spark, data_dir).select("id", "severity"))
    return df.select("id", severe_flag("severity").alias("is_severe"))


SEVERE_FLAG_SQL = "SELECT DISTINCT id, CASE WHEN severity >= 3 THEN 1 ELSE 0 END AS is_severe FROM accidents"

DROP_UNUSED_COLUMNS_SQL = "SELECT " + ", ".join(
    c for c in ACCIDENT_COLUMNS if c not in ("end_lat", "end_lng", "id", "description", "wind_chill_f",
                                             "precipitation_in", "weather_timestamp", "turning_loop",
                                             "airport_code", "zipcode", "country")
) + " FROM accidents"



def _nearest_at_station(column: str) -> str:
    gap = "abs(date_diff('microsecond', a.at, b.at))"
    return f"""(SELECT b.{column} FROM r b WHERE b.airport_code = a.airport_code AND b.{column} IS NOT NULL AND {gap} <= 10800000000
        ORDER BY {gap}, b.at, b.id LIMIT 1) AS near_{column}"""


STATION_WEATHER_FILL_SQL = f"""
WITH r AS (SELECT DISTINCT ON (id) id, airport_code, {parse_time_sql('weather_timestamp')} AS at, wind_direction, weather_condition,
                  {', '.join(f'CASE WHEN NOT isnan({c}) THEN {c} END AS {c}' for c in WEATHER_COLUMNS[:5])} FROM accidents),
n AS (SELECT a.*, {', '.join(map(_nearest_at_station, WEATHER_COLUMNS))} FROM r a)
SELECT id, {', '.join(f'coalesce({c}, near_{c}) AS {c}' for c in WEATHER_COLUMNS)},
       CAST({' + '.join(f'CAST({c} IS NULL AND near_{c} IS NOT NULL AS INTEGER)' for c in WEATHER_COLUMNS)} AS INTEGER) AS filled FROM n
"""
