"""Report summaries over the enriched accident table.

Each query derives the enriched table from the delivered records (or takes
it from a caller) and returns one summary table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashscope.operators import summaries as S
from crashscope.operators.quantiles import exact_percentiles
from crashscope.operators.risk import relative_risks
from crashscope.plans.cleaning import enriched
from crashscope.plans.reference_sql import enriched_with
from crashscope.schema import CORRELATION_COLUMNS, ROAD_FLAGS

W = enriched_with()


def severity_counts_of(df: DataFrame) -> DataFrame:
    return S.counts_by(df, ["severity"]).orderBy("severity")


def severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return severity_counts_of(enriched(spark, data_dir))


SEVERITY_COUNTS_SQL = W + "SELECT severity, count(*) AS accidents FROM enriched WHERE severity IS NOT NULL GROUP BY 1"


def severity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    s = S.shares(enriched(spark, data_dir), "severity", pct=True, digits=2, out="share_pct")
    return s.select("rank", "severity", "share_pct")


SEVERITY_SHARES_SQL = W + """
, c AS (SELECT severity, count(*) AS n FROM enriched WHERE severity IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, severity) AS INTEGER) AS rank,
       severity, round_even(100.0 * n / sum(n) OVER (), 2) AS share_pct FROM c
"""


def hourly_counts_of(df: DataFrame) -> DataFrame:
    return S.counts_by(df, ["hour"]).orderBy("hour")


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_counts_of(enriched(spark, data_dir))


HOURLY_COUNTS_SQL = W + "SELECT hour, count(*) AS accidents FROM enriched WHERE hour IS NOT NULL GROUP BY 1"


def weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.weekday_counts(enriched(spark, data_dir))


WEEKDAY_COUNTS_SQL = W + """
, cal AS (SELECT * FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'),
                                  (4, 'Friday'), (5, 'Saturday'), (6, 'Sunday')) t(day_index, day_of_week)),
c AS (SELECT day_of_week, count(*) AS accidents FROM enriched WHERE day_of_week IS NOT NULL GROUP BY 1)
SELECT CAST(day_index AS INTEGER) AS day_index, cal.day_of_week, accidents FROM cal LEFT JOIN c USING (day_of_week)
"""


def monthly_counts_of(df: DataFrame) -> DataFrame:
    return S.counts_by(df, ["month"]).orderBy("month")


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_counts_of(enriched(spark, data_dir))


MONTHLY_COUNTS_SQL = W + "SELECT month, count(*) AS accidents FROM enriched WHERE month IS NOT NULL GROUP BY 1"


def yearly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.counts_by(enriched(spark, data_dir), ["year"]).orderBy("year")


YEARLY_COUNTS_SQL = W + "SELECT year, count(*) AS accidents FROM enriched WHERE year IS NOT NULL GROUP BY 1"


def _top_sql(col: str, n: int) -> str:
    return W + f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, {col}) AS INTEGER) AS rank, {col}, count(*) AS accidents
FROM enriched WHERE {col} IS NOT NULL GROUP BY {col} ORDER BY rank LIMIT {n}
"""


def top_states(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    return S.top_n(enriched(spark, data_dir), "state", n)


TOP_STATES_SQL = _top_sql("state", 15)


def top_cities(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    return S.top_n(enriched(spark, data_dir), "city", n)


TOP_CITIES_SQL = _top_sql("city", 15)


def top_weather_conditions(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    return S.top_n(enriched(spark, data_dir), "weather_condition", n)


TOP_WEATHER_CONDITIONS_SQL = _top_sql("weather_condition", 15)


def top_places(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    return S.top_n(enriched(spark, data_dir), "place", n)


TOP_PLACES_SQL = _top_sql("place", 15)


def day_night_share_of(df: DataFrame) -> DataFrame:
    s = S.shares(df, "sunrise_sunset", pct=False, digits=None, out="share")
    return s.select("rank", "sunrise_sunset", "accidents", "share")


def day_night_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return day_night_share_of(enriched(spark, data_dir))


DAY_NIGHT_SHARE_SQL = W + """
, c AS (SELECT sunrise_sunset, count(*) AS accidents FROM enriched WHERE sunrise_sunset IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY accidents DESC, sunrise_sunset) AS INTEGER) AS rank,
       sunrise_sunset, accidents, accidents * 1.0 / sum(accidents) OVER () AS share FROM c
"""


def _hist_sql(col: str, bins: int, variable: bool = False) -> str:
    var = f"'{col}' AS variable, " if variable else ""
    return f"""
r AS (SELECT min({col}) AS lo0, max({col}) AS hi0 FROM enriched WHERE {col} IS NOT NULL),
r2 AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
              CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r WHERE lo0 IS NOT NULL),
r3 AS (SELECT lo, (hi - lo) / {bins} AS w FROM r2),
b AS (SELECT CAST(least(floor(({col} - lo) / w), {bins - 1}) AS INTEGER) AS bin FROM enriched, r3 WHERE {col} IS NOT NULL),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY 1),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range({bins}))
SELECT {var}g.bin, lo + g.bin * w AS bin_start, lo + g.bin * w + w AS bin_end, coalesce(n, 0) AS accidents
FROM g CROSS JOIN r3 LEFT JOIN c USING (bin)
"""


def temperature_histogram(spark: SparkSession, data_dir: str, bins: int = 60) -> DataFrame:
    return S.histogram(enriched(spark, data_dir), "temperature_f", bins)


TEMPERATURE_HISTOGRAM_SQL = W + ", " + _hist_sql("temperature_f", 60)


def visibility_humidity_histograms_of(df: DataFrame, bins: int = 40) -> DataFrame:
    parts = [
        S.histogram(df, c, bins).select(F.lit(c).alias("variable"), "*") for c in ("visibility_mi", "humidity_pct")
    ]
    return parts[0].unionByName(parts[1])


def visibility_humidity_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return visibility_humidity_histograms_of(enriched(spark, data_dir))


VISIBILITY_HUMIDITY_HISTOGRAMS_SQL = (
    W + ", v AS (WITH " + _hist_sql("visibility_mi", 40, True) + "), h AS (WITH "
    + _hist_sql("humidity_pct", 40, True) + ") SELECT * FROM v UNION ALL SELECT * FROM h"
)


def weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.weekday_hour_matrix(enriched(spark, data_dir))


WEEKDAY_HOUR_MATRIX_SQL = W + """
, cal AS (SELECT * FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'),
                                  (4, 'Friday'), (5, 'Saturday'), (6, 'Sunday')) t(day_index, day_of_week)),
c AS (SELECT day_of_week, hour, count(severity) AS n FROM enriched
      WHERE day_of_week IS NOT NULL AND hour IS NOT NULL GROUP BY 1, 2)
SELECT CAST(day_index AS INTEGER) AS day_index, cal.day_of_week, """ + ", ".join(
    f"(SELECT n FROM c WHERE c.day_of_week = cal.day_of_week AND c.hour = {h}) AS h{h:02d}" for h in range(24)
) + " FROM cal"


def weather_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.correlation_matrix(enriched(spark, data_dir), CORRELATION_COLUMNS)


def _corr_sql() -> str:
    parts = []
    for a in CORRELATION_COLUMNS:
        for b in CORRELATION_COLUMNS:
            x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
            parts.append(
                f"SELECT '{a}' AS var_a, '{b}' AS var_b, CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
                f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END AS corr FROM enriched"
            )
    return W + "\nUNION ALL ".join(parts)


WEATHER_CORRELATION_MATRIX_SQL = _corr_sql()


def hour_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.counts_by(enriched(spark, data_dir), ["hour", "severity"])


HOUR_SEVERITY_COUNTS_SQL = W + """
SELECT hour, severity, count(*) AS accidents FROM enriched
WHERE hour IS NOT NULL AND severity IS NOT NULL GROUP BY 1, 2
"""


def severity_by_top_weather(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    df = enriched(spark, data_dir).where(F.col("severity").isNotNull())
    top = S.top_n(enriched(spark, data_dir), "weather_condition", n).select("weather_condition")
    return S.counts_by(df.join(F.broadcast(top), "weather_condition", "left_semi"), ["weather_condition", "severity"])


SEVERITY_BY_TOP_WEATHER_SQL = W + """
, t AS (SELECT weather_condition FROM enriched WHERE weather_condition IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, weather_condition LIMIT 10)
SELECT weather_condition, severity, count(*) AS accidents FROM enriched
WHERE severity IS NOT NULL AND weather_condition IN (SELECT weather_condition FROM t) GROUP BY 1, 2
"""


def combined_summary_of(df: DataFrame) -> DataFrame:
    return S.combined_summary(df, top=10, temperature_bins=60)


def combined_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined_summary_of(enriched(spark, data_dir))


def duration_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, timed count, mean, exact median and maximum duration per severity."""
    df = enriched(spark, data_dir)
    stats = df.groupBy("severity").agg(
        F.count(F.lit(1)).alias("accidents"),
        F.count("duration_min").alias("timed"),
        F.avg("duration_min").alias("mean_min"),
        F.max("duration_min").alias("max_min"),
    )
    timed = df.where(F.col("duration_min").isNotNull()).select("severity", "duration_min")
    med = exact_percentiles(timed, "severity", "duration_min", [0.5])
    meds = spark.createDataFrame(
        [(k, v[1][0]) for k, v in med.items()], "severity int, median_min double"
    )
    return stats.join(F.broadcast(meds), stats["severity"].eqNullSafe(meds["severity"]), "left").select(
        stats["severity"], "accidents", "timed", "mean_min", "median_min", "max_min"
    )


DURATION_BY_SEVERITY_SQL = W + """
SELECT severity, count(*) AS accidents, count(duration_min) AS timed, avg(duration_min) AS mean_min,
       quantile_cont(duration_min, 0.5) AS median_min, max(duration_min) AS max_min
FROM enriched GROUP BY severity
"""


def severe_share_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    df = enriched(spark, data_dir)
    return df.where(F.col("time_of_day").isNotNull()).groupBy("time_of_day").agg(
        F.count(F.lit(1)).alias("accidents"),
        F.count_if(F.col("is_severe") == 1).alias("severe"),
    ).withColumn("severe_share", F.col("severe") / F.col("accidents"))


SEVERE_SHARE_BY_TIME_OF_DAY_SQL = W + """
SELECT time_of_day, count(*) AS accidents, count(*) FILTER (WHERE is_severe = 1) AS severe,
       count(*) FILTER (WHERE is_severe = 1) * 1.0 / count(*) AS severe_share
FROM enriched GROUP BY 1
"""


def state_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    df = enriched(spark, data_dir).where(F.col("year").isNotNull())
    return df.groupBy("state", "year", "month").agg(F.count(F.lit(1)).alias("accidents"))


STATE_MONTHLY_TREND_SQL = W + """
SELECT state, year, month, count(*) AS accidents FROM enriched WHERE year IS NOT NULL GROUP BY 1, 2, 3
"""


def _combined_sql() -> str:
    return W + """
, tr AS (SELECT min(temperature_f) AS lo0, max(temperature_f) AS hi0 FROM enriched WHERE temperature_f IS NOT NULL),
tr2 AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM tr WHERE lo0 IS NOT NULL),
tr3 AS (SELECT lo, (hi - lo) / 60 AS w FROM tr2),
tb AS (SELECT CAST(least(floor((temperature_f - lo) / w), 59) AS INTEGER) AS bin FROM enriched, tr3 WHERE temperature_f IS NOT NULL),
tc AS (SELECT bin, count(*) AS n FROM tb GROUP BY 1),
cal AS (SELECT * FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'),
                                  (4, 'Friday'), (5, 'Saturday'), (6, 'Sunday')) t(day_index, day_of_week)),
wd AS (SELECT day_of_week, count(*) AS n FROM enriched WHERE day_of_week IS NOT NULL GROUP BY 1)
SELECT 'severity' AS panel, CAST(severity AS VARCHAR) AS key, NULL AS key2, count(*) AS accidents FROM enriched WHERE severity IS NOT NULL GROUP BY severity
UNION ALL SELECT 'hour', CAST(hour AS VARCHAR), NULL, count(*) FROM enriched WHERE hour IS NOT NULL GROUP BY hour
UNION ALL SELECT 'weekday', cal.day_of_week, NULL, n FROM cal LEFT JOIN wd USING (day_of_week)
UNION ALL SELECT 'month', CAST(month AS VARCHAR), NULL, count(*) FROM enriched WHERE month IS NOT NULL GROUP BY month
UNION ALL SELECT * FROM (SELECT 'state', state, CAST(row_number() OVER (ORDER BY count(*) DESC, state) AS VARCHAR) AS r, count(*) FROM enriched WHERE state IS NOT NULL GROUP BY state ORDER BY count(*) DESC, state LIMIT 10)
UNION ALL SELECT * FROM (SELECT 'city', city, CAST(row_number() OVER (ORDER BY count(*) DESC, city) AS VARCHAR), count(*) FROM enriched WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city LIMIT 10)
UNION ALL SELECT * FROM (SELECT 'weather', weather_condition, CAST(row_number() OVER (ORDER BY count(*) DESC, weather_condition) AS VARCHAR), count(*) FROM enriched WHERE weather_condition IS NOT NULL GROUP BY weather_condition ORDER BY count(*) DESC, weather_condition LIMIT 10)
UNION ALL SELECT 'temperature', CAST(g.range AS VARCHAR), NULL, coalesce(n, 0) FROM range(60) g LEFT JOIN tc ON tc.bin = g.range WHERE EXISTS (SELECT 1 FROM tr3)
UNION ALL SELECT 'weekday_hour', day_of_week, CAST(hour AS VARCHAR), count(severity) FROM enriched WHERE day_of_week IS NOT NULL AND hour IS NOT NULL GROUP BY day_of_week, hour
UNION ALL SELECT 'day_night', sunrise_sunset, NULL, count(*) FROM enriched WHERE sunrise_sunset IS NOT NULL GROUP BY sunrise_sunset
"""


COMBINED_SUMMARY_SQL = _combined_sql()


RISK_FACTORS = ["hour", "day_of_week", "weather_condition", "sunrise_sunset", *ROAD_FLAGS]


def severity_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which hours, days, weather, light and road features go with more severe accidents than usual."""
    return relative_risks(enriched(spark, data_dir), RISK_FACTORS)


SEVERITY_RISK_FACTORS_SQL = W + ", overall AS (SELECT avg(is_severe) AS usual FROM enriched)" + " UNION ALL ".join(
    f"""
SELECT '{factor}' AS factor, CAST({factor} AS VARCHAR) AS value, count(*) AS accidents, avg(is_severe) AS severe_share,
       avg(severity) AS mean_severity, avg(is_severe) / nullif(max(usual), 0) AS relative_risk
FROM enriched, overall WHERE {factor} IS NOT NULL GROUP BY {factor}"""
    for factor in RISK_FACTORS
)
