"""Jobs over newly delivered records: how they differ, what they change, and what the saved model says of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashscope.functions.columns import lenient_timestamp
from crashscope.operators import boosting as B
from crashscope.operators import clean as C
from crashscope.operators import metrics as M
from crashscope.operators.drift import drift_by_column
from crashscope.operators.features import enrich
from crashscope.operators.modelprep import feature_matrix, model_features
from crashscope.operators.versions import changes_by_group
from crashscope.plans.cleaning import distinct_ids, enriched
from crashscope.plans.models import fingerprint, packed_model
from crashscope.schema import ACCIDENT_COLUMNS, ACCIDENT_FIELDS, FEATURE_COLUMNS, ROAD_FLAGS, UNUSED_COLUMNS
from crashscope.sources import csv_drop, merge
from crashscope.sources.sinks import read_written, saved_version, stored, write_table
from crashscope.sources.tables import read_accidents, read_csv_lines, read_updates

#: Columns whose distribution tells whether a delivery looks like the records before it.
COMPARED = {name: kind for name, kind in ACCIDENT_FIELDS if name not in [*UNUSED_COLUMNS, "start_time", "end_time"]}
FILLED_NUMBERS = ["temperature_f", "humidity_pct", "pressure_in", "visibility_mi", "wind_speed_mph", "distance_mi"]


def delivery_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file and column, how far its values have moved from the existing records."""
    base = distinct_ids(read_accidents(spark, data_dir).select("id", *COMPARED))
    return drift_by_column(csv_drop.typed_records(read_csv_lines(spark, data_dir)), base, COMPARED)


def release_refresh_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bring the records up to date with new CSV records and then corrections, and report changes by state and month.

    Writes the rejected lines, the current records (one per id) and the enriched table built from them. Both
    sides of the report are uncleaned. Running it again over the same deliveries gives the same tables.
    """
    lines = read_csv_lines(spark, data_dir)
    write_table(csv_drop.quarantine(lines), "csv_quarantine", root)
    before = distinct_ids(read_accidents(spark, data_dir))
    arriving = csv_drop.typed_records(lines).select(*ACCIDENT_COLUMNS).join(before.select("id"), "id", "left_anti")
    records = before.unionByName(arriving.select(*ACCIDENT_COLUMNS))
    after = stored(merge.apply_updates(records, read_updates(spark, data_dir)), "accidents_current", root)
    write_table(enrich(C.clean_accidents(after)), "accidents_enriched", root, partition_by=["year"])
    start = lenient_timestamp("start_time")
    by_month = lambda records: records.withColumns({"year": F.year(start), "month": F.month(start)})
    return changes_by_group(by_month(before), by_month(after), ACCIDENT_COLUMNS, ["state", "year", "month"])


def model_inputs(spark: SparkSession, data_dir: str) -> dict[str, dict]:
    """What the boosted model needs to read unseen records: fill values and text codes of its training data.

    They are saved like the model, under the same inputs' fingerprint, and read back from there.
    """
    name = f"boosted_trees_inputs_{fingerprint(spark, data_dir)}"
    if not saved_version(spark, name):
        raw = read_accidents(spark, data_dir)
        rows = [("number", c, v, None) for c, v in C.median_fill_values(raw, FILLED_NUMBERS).items()]
        rows += [("flag", c, None if v is None else float(v), None) for c, v in C.boolean_modes(raw, ROAD_FLAGS).items()]
        rows += [("text", c, None, v) for c, v in C.string_modes(raw, ["sunrise_sunset"]).items()]
        rows += [("code", "sunrise_sunset", float(code), text) for text, code in feature_matrix(enriched(spark, data_dir))[1].items()]
        write_table(spark.createDataFrame(rows, "kind string, column_name string, number double, text string"), name)
    saved = read_written(spark, name).collect()
    of_kind = lambda kind: [r for r in saved if r.kind == kind]
    return {
        "numbers": {r.column_name: r.number for r in of_kind("number")},
        "flags": {r.column_name: None if r.number is None else bool(r.number) for r in of_kind("flag")},
        "texts": {r.column_name: r.text for r in of_kind("text")},
        "codes": {r.text: int(r.number) for r in of_kind("code")},
    }


def score_records(records: DataFrame, model: B.PackedModel, inputs: dict[str, dict]) -> DataFrame:
    """id, severity as given, predicted_severity and probability for every raw record.

    Nothing is fitted here, so a prediction depends on its own record alone. Both results are null if a
    feature is still missing after the fills, such as the hour of an unreadable time, or if a text has no code.
    """
    filled = C.fill_modes(C.fill_with(C.parse_times(records), inputs["numbers"]), inputs["texts"], inputs["flags"])
    features = enrich(filled).select("id", "severity", *model_features(inputs["codes"]))
    whole = F.lit(True)
    for c in FEATURE_COLUMNS:
        whole = whole & F.col(c).isNotNull()
    scored = B.predict(features.where(whole), model, FEATURE_COLUMNS, keep=("id", "severity"))
    nothing = [F.lit(None).cast("int").alias("predicted_severity"), F.lit(None).cast("array<double>").alias("probability")]
    return scored.select("id", "severity", (F.col("prediction") + 1).alias("predicted_severity"), "probability").unionByName(
        features.where(~whole).select("id", "severity", *nothing)
    )


def delivery_scoring_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Predict the severity of newly delivered records with the model of the existing ones.

    Writes the predictions, and accuracy and weighted F1 over those whose severity was delivered.
    """
    records = stored(csv_drop.typed_records(read_csv_lines(spark, data_dir)), "delivered_records", root)
    scores = stored(score_records(records, packed_model(spark, data_dir), model_inputs(spark, data_dir)), "delivery_scores", root)
    known = scores.where("severity is not null and predicted_severity is not null")
    known = known.select(F.lit("Boosted Trees").alias("model"), (F.col("severity") - 1).alias("label"), (F.col("predicted_severity") - 1).alias("prediction"))
    write_table(M.model_comparison(spark, known), "delivery_metrics", root)
    return scores
