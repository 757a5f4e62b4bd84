"""Scoring-request jobs: validation into typed fields with a quarantine of rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.drift import feature_drift
from orderlens.operators.requests import validate_requests
from orderlens.session import artifact_dir
from orderlens.sources.tables import read_table


def unique_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests with repeated deliveries once (copies share request_id)."""
    return read_table(spark, data_dir, "score_requests").dropDuplicates(["request_id"])


def request_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every distinct request parsed into typed fields and marked valid or rejected.

    The result is written once, partitioned into valid and rejected tables
    (`valid=true`, `valid=false`), and read back.
    """
    target = out_dir or artifact_dir(spark, "request_validation")
    checked = validate_requests(unique_requests(spark, data_dir))
    checked.write.mode("overwrite").partitionBy("valid").parquet(f"{target}/requests")
    back = spark.read.parquet(f"{target}/requests")
    return back.select("request_id", "endpoint", F.col("valid").cast("boolean").alias("valid"), "error", "age", "income", "credit_score", "has_default",
                       "school", "year")


def _long(df: DataFrame, keys: list, features: dict[str, str]) -> DataFrame:
    """One row per feature (name: column) with its value, missing values left out."""
    values = F.array(*[F.struct(F.lit(name).alias("feature"), F.col(c).cast("double").alias("value")) for name, c in features.items()])
    return df.select(*keys, F.inline(values)).where("value IS NOT NULL")


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by month, how far valid requests have moved from the rows the credit and hiring models learn from."""
    credit = {c: c for c in ("age", "income", "credit_score", "has_default")}
    month = F.trunc("received_at", "month").alias("month")
    valid = validate_requests(unique_requests(spark, data_dir), "received_at").where("valid")
    sent = _long(valid, ["endpoint", month], credit | {"school": "school", "year": "year"})
    applications = _long(read_table(spark, data_dir, "credit_applications"), [F.lit("credit").alias("endpoint")], credit)
    candidates = _long(read_table(spark, data_dir, "candidates").where("hired IS NOT NULL"), [F.lit("hiring").alias("endpoint")],
                       {"school": "school", "year": "years_experience"})
    return feature_drift(sent, applications.unionByName(candidates))
