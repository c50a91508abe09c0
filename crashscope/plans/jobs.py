"""End-to-end jobs: the full analysis run and the notebook's model comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashscope.operators import boosting as B
from crashscope.operators import metrics as M
from crashscope.operators import summaries as S
from crashscope.operators.modelprep import feature_matrix
from crashscope.operators.profile import describe, missing_profile
from crashscope.plans import summaries as P
from crashscope.plans.cleaning import build_enriched_table
from crashscope.plans.geo import hotspot_job
from crashscope.plans.models import (
    background_attributions,
    boosted_test_predictions,
    forest_predictions,
    global_importance_of,
    logistic_predictions,
    severity_training_job,
    split_summary_of,
    split_with_key,
)
from crashscope.schema import FEATURE_COLUMNS, NUMERIC_COLUMNS
from crashscope.sources.sinks import read_written, stored, write_table
from crashscope.sources.tables import read_accidents


def notebook_analysis_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Profile, clean inside the lower-48 box, enrich, split, train three classifiers and compare them.

    Writes the raw missing-value profile and description, the split summary
    and the comparison table; returns the comparison (accuracy and weighted
    F1 per model on the same test rows, rounded half to even to 4 places).
    """
    raw = read_accidents(spark, data_dir)
    write_table(missing_profile(raw), "notebook_missing_profile", root)
    write_table(describe(raw, NUMERIC_COLUMNS), "notebook_describe", root)
    split = stored(split_with_key(spark, data_dir, bbox=True), "notebook_split", root)
    write_table(split_summary_of(split), "notebook_split_summary", root)
    preds = (
        logistic_predictions(split).select(F.lit("Logistic Regression").alias("model"), "label", "prediction")
        .unionByName(forest_predictions(split).select(F.lit("Random Forest").alias("model"), "label", "prediction"))
        .unionByName(
            boosted_test_predictions(spark, data_dir, split, bbox=True)
            .select(F.lit("Boosted Trees").alias("model"), "label", "prediction")
        )
    )
    comparison = M.model_comparison(spark, stored(preds, "notebook_predictions", root))
    return stored(comparison, "model_comparison", root)


def analysis_batch_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Clean, summarise, map, model and explain all accidents; every result is written as a named table.

    The enriched table is written first, and the summaries and the model read it from there. It is also
    what the job returns. Each run adds a new version of every table.
    """
    table = build_enriched_table(spark, data_dir, root=root)
    summaries = {
        "severity_counts": P.severity_counts_of(table),
        "hourly_counts": P.hourly_counts_of(table),
        "weekday_counts": S.weekday_counts(table),
        "monthly_counts": P.monthly_counts_of(table),
        "top_states": S.top_n(table, "state", 15),
        "top_cities": S.top_n(table, "city", 15),
        "top_weather_conditions": S.top_n(table, "weather_condition", 15),
        "temperature_histogram": S.histogram(table, "temperature_f", 60),
        "weekday_hour_matrix": S.weekday_hour_matrix(table),
        "day_night_share": P.day_night_share_of(table),
        "combined_summary": P.combined_summary_of(table),
    }
    for name, result in summaries.items():
        write_table(result, name, root)
    hotspot_job(spark, data_dir, root)
    severity_training_job(spark, data_dir, root, matrix=feature_matrix(table)[0])
    predictions = read_written(spark, "severity_test_predictions", root)
    write_table(M.accuracy_table(spark, predictions), "accuracy_score", root)
    write_table(M.weighted_f1_table(spark, predictions), "weighted_f1", root)
    model = B.load_model(read_written(spark, "boosted_trees_severity", root), FEATURE_COLUMNS)
    test = read_written(spark, "severity_split", root).where(F.col("split") == "test")
    attributions = stored(background_attributions(test, model), "interventional_shap_attributions", root)
    write_table(global_importance_of(attributions), "global_shap_importance", root)
    return table
