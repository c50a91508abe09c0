"""Single files, dataset folders and replaced data are told apart by what Spark lists."""

from __future__ import annotations
from crashscope.streaming.feed import parquet_stream


def count_stream(spark, source: str, name: str) -> int:
    stream = parquet_stream(spark, source, "id long").writeStream.format("memory").queryName(name)
    stream.trigger(availableNow=True).start().awaitTermination()
    return spark.table(name).count()


def test_streams_read_a_dataset_folder_or_one_of_its_files(spark, tmp_path):
    folder = tmp_path / "feed.parquet"
    spark.range(10).repartition(2).write.parquet(str(folder))
    assert count_stream(spark, f"file://{folder}", "from_folder") == 10
    one = next(folder.glob("*.parquet"))
    assert count_stream(spark, f"file://{one}", "from_file") == spark.read.parquet(str(one)).count() < 10


def test_model_rows_are_cleaned_once(spark):
    from crashscope.operators.modelprep import feature_matrix
    from crashscope.schema import FEATURE_COLUMNS, ROAD_FLAGS

    kinds = {c: "true" for c in ROAD_FLAGS} | {"sunrise_sunset": "'Day'"}
    records = spark.range(20).selectExpr("cast(id % 4 + 1 as int) as severity", *[f"{kinds.get(c, 'cast(id % 10 as double)')} as {c}" for c in FEATURE_COLUMNS])
    matrix, codes = feature_matrix(records.distinct())
    assert codes == {"Day": 0} and matrix.count() == 20
    assert "Aggregate" not in matrix._jdf.queryExecution().optimizedPlan().toString()
