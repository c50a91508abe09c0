"""Severity models: feature matrix, split, scaling, three classifiers, scoring and metrics."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashscope.operators import boosting as B
from crashscope.operators import metrics as M
from crashscope.operators.explain import path_attributions
from crashscope.operators.modelprep import apply_scaling, feature_matrix as build_matrix
from crashscope.operators.modelprep import scaling_stats, stratified_split as split_rows
from crashscope.plans.cleaning import enriched
from crashscope.schema import FEATURE_COLUMNS
from crashscope.sources.sinks import read_written, saved_version, stored, write_table
from crashscope.sources.tables import table_path

SEED = 42


def matrix_with_key(spark: SparkSession, data_dir: str, bbox: bool = False) -> DataFrame:
    return build_matrix(enriched(spark, data_dir, bbox=bbox))[0]


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix_with_key(spark, data_dir).select(*FEATURE_COLUMNS, "label")


def sunrise_label_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    codes = build_matrix(enriched(spark, data_dir))[1]
    return spark.createDataFrame(sorted(codes.items(), key=lambda kv: kv[1]), "value string, code int")


def split_with_key(spark: SparkSession, data_dir: str, bbox: bool = False) -> DataFrame:
    return split_rows(matrix_with_key(spark, data_dir, bbox), seed=SEED)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_with_key(spark, data_dir).select(*FEATURE_COLUMNS, "label", "split")


def split_summary_of(split: DataFrame) -> DataFrame:
    return split.groupBy("split", "label").agg(F.count(F.lit(1)).alias("rows"))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_summary_of(split_with_key(spark, data_dir))


def standard_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = scaling_stats(feature_matrix(spark, data_dir))
    return spark.createDataFrame(stats, "ordinal int, feature string, mean double, std double, scale double")


# ---- stand-in predictions for the metric operators --------------------------------

def rule_predictions(matrix: DataFrame) -> DataFrame:
    """A fixed rule predictor: 0 at a traffic signal, else 2 for 1+ miles affected, else 1."""
    pred = F.when(F.col("traffic_signal") == 1.0, 0).when(F.col("distance_mi") >= 1.0, 2).otherwise(1)
    return matrix.select("label", pred.alias("prediction"))


def accuracy_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.accuracy_table(spark, rule_predictions(feature_matrix(spark, data_dir)))


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.weighted_f1_table(spark, rule_predictions(feature_matrix(spark, data_dir)))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.classification_report(spark, rule_predictions(feature_matrix(spark, data_dir)))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion_matrix(spark, rule_predictions(feature_matrix(spark, data_dir)))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    m = feature_matrix(spark, data_dir)
    preds = (
        m.select(F.lit("majority").alias("model"), "label", F.lit(1).alias("prediction"))
        .unionByName(rule_predictions(m).select(F.lit("signal_rule").alias("model"), "label", "prediction"))
        .unionByName(m.select(F.lit("distance_rule").alias("model"), "label",
                              F.when(F.col("distance_mi") >= 1.0, 2).otherwise(1).alias("prediction")))
    )
    return M.model_comparison(spark, preds)


# ---- trained models ---------------------------------------------------------------

def _assembled(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features").transform(df)


def _predictions(model, df: DataFrame) -> DataFrame:
    scored = model.transform(_assembled(df))
    return scored.select(
        "row_key", "label", F.col("prediction").cast("int").alias("prediction"),
        vector_to_array("probability").alias("probability"),
    )


def logistic_predictions(split: DataFrame) -> DataFrame:
    """Multinomial logistic regression on scaled features, C = 1 (L2 on the summed loss)."""
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    stats = scaling_stats(train)
    n = train.count()
    lr = LogisticRegression(
        family="multinomial", maxIter=500, regParam=1.0 / max(n, 1), elasticNetParam=0.0,
        standardization=False, fitIntercept=True, tol=1e-8,
    )
    model = lr.fit(_assembled(apply_scaling(train, stats)))
    return _predictions(model, apply_scaling(test, stats))


def logistic_regression_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return logistic_predictions(split_with_key(spark, data_dir))


def forest_predictions(split: DataFrame) -> DataFrame:
    """200 Gini trees of depth at most 15 on bootstrap samples, 4 candidate features per split."""
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    rf = RandomForestClassifier(
        numTrees=200, maxDepth=15, impurity="gini", featureSubsetStrategy="4", bootstrap=True,
        seed=SEED, subsamplingRate=1.0,
    )
    model = rf.fit(_assembled(train))
    return _predictions(model, test)


def random_forest_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return forest_predictions(split_with_key(spark, data_dir))


def fingerprint(spark: SparkSession, data_dir: str, params: B.BoostParams | None = None, bbox: bool = False) -> str:
    """Changes with the settings and with the names, sizes and times of the accident table's files."""
    files = spark.read.parquet(table_path(data_dir, "accidents"))
    files = files.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    stamp = files.agg(F.bit_xor(F.xxhash64("file_path", "file_size", "file_modification_time"))).first()[0]
    text = f"{stamp}|{params or B.BoostParams()}|{bbox}"
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def boosted_model(spark: SparkSession, data_dir: str, params: B.BoostParams | None = None,
                  bbox: bool = False, split: DataFrame | None = None) -> DataFrame:
    """The boosted node table for these inputs: read back if saved, else trained on the split's training rows and saved.

    Equal inputs give equal trees, so jobs that train side by side may each save theirs, and any will do.
    """
    params = params or B.BoostParams()
    name = f"boosted_trees_model_{fingerprint(spark, data_dir, params, bbox)}"
    if saved_version(spark, name):
        return read_written(spark, name)
    split = split if split is not None else split_with_key(spark, data_dir, bbox)
    train = split.where(F.col("split") == "train")
    return stored(B.train(train, FEATURE_COLUMNS, params), name)


def boosted_trees_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return boosted_model(spark, data_dir)


def packed_model(spark: SparkSession, data_dir: str) -> B.PackedModel:
    return B.load_model(boosted_model(spark, data_dir), FEATURE_COLUMNS)


def batch_severity_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    model = packed_model(spark, data_dir)
    scored = B.predict(matrix_with_key(spark, data_dir), model, FEATURE_COLUMNS)
    return scored.select(
        "row_key", "label", "prediction", (F.col("prediction") + 1).alias("predicted_severity"), "probability"
    )


def logloss_per_round(spark: SparkSession, data_dir: str) -> DataFrame:
    model = packed_model(spark, data_dir)
    test = split_with_key(spark, data_dir).where(F.col("split") == "test")
    return B.logloss_by_round(test, model, FEATURE_COLUMNS)


def gain_importance_of(nodes: DataFrame, top: int = 15) -> DataFrame:
    per = nodes.where(F.col("feature").isNotNull()).groupBy("feature").agg(
        F.avg("gain").alias("mean_gain"), F.count(F.lit(1)).alias("splits")
    )
    best = per.orderBy(F.desc("mean_gain"), "feature").limit(top)
    w = Window.orderBy(F.desc("mean_gain"), "feature")
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "mean_gain", "splits")


def gain_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return gain_importance_of(boosted_model(spark, data_dir))


def boosted_test_predictions(spark: SparkSession, data_dir: str, split: DataFrame, bbox: bool = False) -> DataFrame:
    model = B.load_model(boosted_model(spark, data_dir, bbox=bbox, split=split), FEATURE_COLUMNS)
    return B.predict(split.where(F.col("split") == "test"), model, FEATURE_COLUMNS)


def severity_training_job(spark: SparkSession, data_dir: str, root: str | None = None, matrix: DataFrame | None = None) -> DataFrame:
    """Features, split, boosted trees, test predictions and metrics; every piece is written.

    `matrix` is the keyed feature matrix, where a job has it already.
    """
    split = split_rows(matrix, seed=SEED) if matrix is not None else split_with_key(spark, data_dir)
    split = stored(split, "severity_split", root)
    nodes = boosted_model(spark, data_dir, split=split)
    write_table(nodes, "boosted_trees_severity", root)
    model = B.load_model(nodes, FEATURE_COLUMNS)
    test = split.where(F.col("split") == "test")
    preds = stored(B.predict(test, model, FEATURE_COLUMNS), "severity_test_predictions", root)
    write_table(M.classification_report(spark, preds), "classification_report", root)
    write_table(M.confusion_matrix(spark, preds), "confusion_matrix", root)
    write_table(B.logloss_by_round(test, model, FEATURE_COLUMNS), "logloss_per_round", root)
    cells = M.confusion_counts(preds).get(None, {})
    _, _, acc = M.accuracy_of(cells)
    counts = {r["split"]: r["n"] for r in split.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    row = ("Boosted Trees", counts.get("train", 0), counts.get("test", 0),
           M.round_half_even(acc, 4), M.round_half_even(M.weighted_f1_of(cells), 4))
    return spark.createDataFrame([row], "model string, train_rows bigint, test_rows bigint, accuracy double, f1_weighted double")


def path_shap_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact path-dependent attributions of the boosted model's margins for every test row."""
    model = packed_model(spark, data_dir)
    test = split_with_key(spark, data_dir).where(F.col("split") == "test")
    return path_attributions(test, model, FEATURE_COLUMNS)


def background_attributions(test: DataFrame, model: B.PackedModel, background_rows: int = 100) -> DataFrame:
    """Attributions of every test row against `background_rows` of them, which a seeded hash of the key chooses."""
    chosen = test.orderBy(F.xxhash64(F.lit(SEED), "row_key"), "row_key").limit(background_rows).select(*FEATURE_COLUMNS).collect()
    return path_attributions(test, model, FEATURE_COLUMNS, background=np.array(chosen, dtype=np.float64))


def interventional_shap_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feature adds to the boosted model's margins, compared with 100 background accidents."""
    model = packed_model(spark, data_dir)
    return background_attributions(split_with_key(spark, data_dir).where(F.col("split") == "test"), model)


def global_importance_of(attributions: DataFrame, top: int = 15) -> DataFrame:
    """Mean absolute attribution per class of the `top` features with the largest sum over classes."""
    per = attributions.groupBy("feature", "class").agg(F.avg(F.abs("shap_value")).alias("mean_abs"))
    total = F.round(F.sum("mean_abs").over(Window.partitionBy("feature")), 12)  # the order of summing leaves no trace
    rank = F.dense_rank().over(Window.orderBy(F.desc("total"), "feature")).cast("int")
    return per.withColumn("total", total).select(rank.alias("rank"), "feature", "class", "mean_abs").where(F.col("rank") <= top)


def global_shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features that move the boosted model most, with their mean effect on each class."""
    return global_importance_of(interventional_shap_attributions(spark, data_dir))


def attribution_bands_of(attributions: DataFrame, top: int = 15, bands: int = 5) -> DataFrame:
    """Spread of the attributions of the `top` features in up to `bands` bands of near equal row counts.

    Bands run from low to high feature values. Equal values share a band, so a flag has at most two.
    """
    cuts = attributions.where(F.col("class") == 0).groupBy("feature").agg(
        F.percentile_approx("feature_value", [i / bands for i in range(1, bands)]).alias("cuts")
    )
    ranked = global_importance_of(attributions, top).select("feature", "rank").distinct()
    placed = attributions.join(F.broadcast(cuts.join(ranked, "feature")), "feature")
    band = F.size(F.array_distinct(F.filter("cuts", lambda cut: cut < F.col("feature_value")))) + 1
    quartiles = F.percentile_approx("shap_value", [0.25, 0.5, 0.75])
    return (
        placed.groupBy("rank", "feature", "class", band.alias("band"))
        .agg(
            F.count("*").alias("rows"), F.min("feature_value").alias("lowest_value"), F.max("feature_value").alias("highest_value"),
            F.min("shap_value").alias("min_shap"), quartiles.alias("q"), F.max("shap_value").alias("max_shap"),
        )
        .select(
            "rank", "feature", "class", "band", "rows", "lowest_value", "highest_value", "min_shap",
            F.col("q")[0].alias("q1_shap"), F.col("q")[1].alias("median_shap"), F.col("q")[2].alias("q3_shap"), "max_shap",
        )
    )


def attribution_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether low or high values of the most telling features push towards each severity."""
    return attribution_bands_of(stored(interventional_shap_attributions(spark, data_dir), "attributions_by_row"))
