"""Summary tables over enriched accident records.

Every chart of the analysis is restated as the table behind it. Counts use
map-side partial aggregation, so a heavy key (one city holding a tenth of
all rows) costs one partial count per task, not a hot reducer. Top-n uses
a distributed top-k (each task keeps n rows) before numbering the winners.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashscope.schema import WEEKDAYS


def counts_by(df: DataFrame, keys: Sequence[str], out: str = "accidents") -> DataFrame:
    """Row count per observed combination of non-null keys."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def top_n(df: DataFrame, key: str, n: int, out: str = "accidents") -> DataFrame:
    """The n most frequent non-null values of `key`, ranked by count descending, ties by value."""
    counted = counts_by(df, [key], out)
    best = counted.orderBy(F.desc(out), F.asc(key)).limit(n)
    w = Window.orderBy(F.desc(out), F.asc(key))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), key, out)


def shares(df: DataFrame, key: str, pct: bool, digits: int | None, out: str) -> DataFrame:
    """Count and share of each non-null value of `key`, ranked by count descending, ties by value."""
    counted = counts_by(df, [key], "accidents")
    total = F.sum("accidents").over(Window.partitionBy())
    share = F.col("accidents") * (100.0 if pct else 1.0) / total
    ranked = counted.withColumn("_share", share)
    w = Window.orderBy(F.desc("accidents"), F.asc(key))
    value = F.bround("_share", digits) if digits is not None else F.col("_share")
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), key, "accidents", value.alias(out))


def weekday_calendar(spark) -> DataFrame:
    """Seven rows, day_index 0 ('Monday') to 6 ('Sunday')."""
    return spark.createDataFrame(list(enumerate(WEEKDAYS)), "day_index int, day_of_week string")


def weekday_counts(df: DataFrame) -> DataFrame:
    """Rows per weekday, always seven rows from Monday; an empty day has a null count."""
    counted = counts_by(df, ["day_of_week"])
    cal = weekday_calendar(df.sparkSession)
    return cal.join(F.broadcast(counted), "day_of_week", "left").select(
        "day_index", "day_of_week", "accidents"
    ).orderBy("day_index")


def value_range(df: DataFrame, column: str) -> tuple[float, float] | None:
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).collect()[0]
    if row["lo"] is None:
        return None
    return float(row["lo"]), float(row["hi"])


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width histogram of the non-null values over [min, max].

    The maximum falls in the last bin; a constant column spans value +/- 0.5;
    empty bins count 0; no values at all gives no rows.
    """
    spark = df.sparkSession
    vals = df.where(F.col(column).isNotNull())
    rng = value_range(vals, column)
    if rng is None:
        return spark.createDataFrame([], "bin int, bin_start double, bin_end double, accidents bigint")
    lo, hi = rng
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col(column) - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counted = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("accidents"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    start = F.lit(lo) + F.col("bin") * F.lit(width)
    return (
        grid.join(F.broadcast(counted), "bin", "left")
        .select(
            "bin",
            start.alias("bin_start"),
            (start + F.lit(width)).alias("bin_end"),
            F.coalesce("accidents", F.lit(0)).cast("long").alias("accidents"),
        )
        .orderBy("bin")
    )


def weekday_hour_matrix(df: DataFrame) -> DataFrame:
    """Count of non-null severity per weekday and hour: seven rows from Monday, columns h00..h23.

    A cell with no rows is null. Pivot values are fixed, so Spark needs no
    extra pass to discover them.
    """
    hours = list(range(24))
    base = df.where(F.col("day_of_week").isNotNull() & F.col("hour").isNotNull())
    piv = base.groupBy("day_of_week").pivot("hour", hours).agg(F.count("severity"))
    piv = piv.select("day_of_week", *[F.col(str(h)).alias(f"h{h:02d}") for h in hours])
    cal = weekday_calendar(df.sparkSession)
    return cal.join(F.broadcast(piv), "day_of_week", "left").select(
        "day_index", "day_of_week", *[f"h{h:02d}" for h in hours]
    ).orderBy("day_index")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows, in one pass.

    Null, never an error, when fewer than two pairs exist or a variable is constant.
    """
    spark = df.sparkSession
    aggs = []
    pairs = []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            tag = f"{a}__{b}"
            aggs += [
                F.regr_sxy(y, x).alias(f"sxy_{tag}"),
                F.regr_sxx(y, x).alias(f"sxx_{tag}"),
                F.regr_syy(y, x).alias(f"syy_{tag}"),
            ]
            pairs.append((a, b, tag))
    row = df.agg(*aggs).collect()[0]
    out = []
    for a, b, tag in pairs:
        sxy, sxx, syy = row[f"sxy_{tag}"], row[f"sxx_{tag}"], row[f"syy_{tag}"]
        if sxy is None or not sxx or not syy:
            corr = None
        elif a == b:
            corr = 1.0
        else:
            corr = sxy / (sxx * syy) ** 0.5
        out.append((a, b, corr))
        if a != b:
            out.append((b, a, corr))
    order = {c: i for i, c in enumerate(columns)}
    out.sort(key=lambda r: (order[r[0]], order[r[1]]))
    return spark.createDataFrame(out, "var_a string, var_b string, corr double")


def severity_by_top_values(df: DataFrame, key: str, n: int) -> DataFrame:
    """Severity mix within each of the n most frequent values of `key`."""
    top = top_n(df, key, n).select(key)
    return counts_by(df.join(F.broadcast(top), key, "left_semi"), [key, "severity"])


def combined_summary(df: DataFrame, top: int = 10, temperature_bins: int = 60) -> DataFrame:
    """All report panels as (panel, key, key2, accidents), from one grouping-sets pass.

    Temperature bins need the column's range first (one small aggregation);
    every other panel comes out of the same grouped scan, split by grouping id.
    """
    spark = df.sparkSession
    rng = value_range(df.where(F.col("temperature_f").isNotNull()), "temperature_f")
    if rng is None:
        tbin = F.lit(None).cast("int")
        lo = hi = width = None
    else:
        lo, hi = rng
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        width = (hi - lo) / temperature_bins
        tbin = F.least(F.floor((F.col("temperature_f") - F.lit(lo)) / F.lit(width)), F.lit(temperature_bins - 1)).cast("int")
    keyed = df.select(
        F.col("severity").cast("string").alias("severity"),
        F.col("severity").alias("_sev"),
        F.col("hour").cast("string").alias("hour"),
        "day_of_week",
        F.col("month").cast("string").alias("month"),
        "state",
        "city",
        "weather_condition",
        tbin.cast("string").alias("tbin"),
        "sunrise_sunset",
    )
    sets = [
        ["severity"],
        ["hour"],
        ["day_of_week"],
        ["month"],
        ["state"],
        ["city"],
        ["weather_condition"],
        ["tbin"],
        ["day_of_week", "hour"],
        ["sunrise_sunset"],
    ]
    all_cols = ["severity", "hour", "day_of_week", "month", "state", "city", "weather_condition", "tbin", "sunrise_sunset"]
    grouped = keyed.groupingSets(
        [[F.col(c) for c in s] for s in sets], *[F.col(c) for c in all_cols]
    ).agg(
        F.grouping_id(*[F.col(c) for c in all_cols]).alias("_gid"),
        F.count(F.lit(1)).alias("_rows"),
        F.count("_sev").alias("_sev_rows"),
    )
    full = (1 << len(all_cols)) - 1

    def gid(cols: Sequence[str]) -> int:
        mask = full
        for c in cols:
            mask &= ~(1 << (len(all_cols) - 1 - all_cols.index(c)))
        return mask

    def panel(name: str, cols: Sequence[str], key2=None, count="_rows"):
        sel = grouped.where(F.col("_gid") == gid(cols))
        for c in cols:
            sel = sel.where(F.col(c).isNotNull())
        return sel.select(
            F.lit(name).alias("panel"),
            F.col(cols[0]).alias("key"),
            (key2 if key2 is not None else F.lit(None).cast("string")).alias("key2"),
            F.col(count).cast("long").alias("accidents"),
        )

    def ranked(name: str, col: str):
        sel = grouped.where((F.col("_gid") == gid([col])) & F.col(col).isNotNull())
        w = Window.orderBy(F.desc("_rows"), F.asc(col))
        return sel.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= top).select(
            F.lit(name).alias("panel"),
            F.col(col).alias("key"),
            F.col("_rank").cast("string").alias("key2"),
            F.col("_rows").cast("long").alias("accidents"),
        )

    cal = weekday_calendar(spark)
    wd = cal.join(
        F.broadcast(panel("weekday", ["day_of_week"]).select(F.col("key").alias("day_of_week"), "accidents")),
        "day_of_week",
        "left",
    ).select(F.lit("weekday").alias("panel"), F.col("day_of_week").alias("key"), F.lit(None).cast("string").alias("key2"), "accidents")
    parts = [
        panel("severity", ["severity"]),
        panel("hour", ["hour"]),
        wd,
        panel("month", ["month"]),
        ranked("state", "state"),
        ranked("city", "city"),
        ranked("weather", "weather_condition"),
        panel("weekday_hour", ["day_of_week", "hour"], key2=F.col("hour"), count="_sev_rows"),
        panel("day_night", ["sunrise_sunset"]),
    ]
    if rng is not None:
        bins = spark.range(temperature_bins).select(F.col("id").cast("string").alias("key"))
        tcounts = panel("temperature", ["tbin"]).select("key", "accidents")
        parts.append(
            bins.join(F.broadcast(tcounts), "key", "left").select(
                F.lit("temperature").alias("panel"),
                "key",
                F.lit(None).cast("string").alias("key2"),
                F.coalesce("accidents", F.lit(0)).cast("long").alias("accidents"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
