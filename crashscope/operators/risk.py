"""Which conditions go with more severe accidents than usual."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def relative_risks(records: DataFrame, factors: Sequence[str], severe: str = "is_severe", severity: str = "severity") -> DataFrame:
    """How much more often accidents are severe for each value of each factor than overall.

    Columns: factor, value (as text), accidents, severe_share, mean_severity (nulls left out) and
    relative_risk, the share over that of all records (null if none is severe). Null values have no row.

    All factors are counted in one pass: a record is stacked to one row a factor, plus one for the overall
    share, and these fold inside each task before they meet.
    """
    overall = F.struct(F.lit(None).cast("string").alias("factor"), F.lit("").alias("value"))
    stack = F.array(overall, *[F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("value")) for f in factors])
    stacked = records.select(F.explode(stack).alias("of"), F.col(severe).alias("severe"), F.col(severity).alias("severity"))
    counted = stacked.where("of.value is not null").groupBy("of.factor", "of.value").agg(
        F.count("*").alias("accidents"), F.avg("severe").alias("severe_share"), F.avg("severity").alias("mean_severity")
    )
    usual = F.max(F.when(F.col("factor").isNull(), F.col("severe_share"))).over(Window.partitionBy())
    return counted.withColumn("relative_risk", F.try_divide("severe_share", usual)).where("factor is not null")
