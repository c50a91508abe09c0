"""Approximate profiles of the accident records, cheap enough for the full feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashscope.operators import approx as X
from crashscope.operators.clean import fill_with
from crashscope.plans.cleaning import enriched
from crashscope.schema import NUMERIC_COLUMNS
from crashscope.sources.tables import read_accidents


def approx_distinct_cities_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    df = X.distinct_per_group(read_accidents(spark, data_dir), "state", "city")
    return df.select("state", F.col("approx").cast("long").alias("cities_approx"))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.quartiles(read_accidents(spark, data_dir), NUMERIC_COLUMNS)


def approx_top_cities(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    hh = X.heavy_hitters(enriched(spark, data_dir), "city", share)
    return hh.select("city", F.col("n").cast("long").alias("accidents_approx"))


def approx_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_accidents(spark, data_dir).select("id", *NUMERIC_COLUMNS)
    return fill_with(df, X.approx_medians(df, NUMERIC_COLUMNS)).select("id", *NUMERIC_COLUMNS)
