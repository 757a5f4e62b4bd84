"""Candidate jobs built on nearest neighbours: exam pass prediction, the hiring k sweep,
the hiring decision service, and SMOTE oversampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import exam_weighted_score, is_test, split_hash
from orderlens.operators.neighbors import NeighborIndex, index_points, knn, majority_vote, search_index
from orderlens.operators.prep import class_counts
from orderlens.operators.ranking import running_totals
from orderlens.operators.requests import validate_requests
from orderlens.session import artifact_dir
from orderlens.sources.tables import read_table

# Display names of the hiring decision (Turkish: "hired", "not hired").
HIRED_TEXT = "Alındı"
NOT_HIRED_TEXT = "Alınmadı"


def _candidates(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "candidates")


def exam_pass_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass/fail of held-out candidates from their 3 nearest training candidates in exam marks."""
    c = _candidates(spark, data_dir).select(
        "candidate_id", "mid_score", "final_score", (exam_weighted_score() >= 50.0).cast("int").alias("passed"),
        is_test(F.col("candidate_id")).alias("_test"))
    train = c.where(~F.col("_test")).withColumnRenamed("candidate_id", "neighbor_id")
    test = c.where(F.col("_test"))
    nb = knn(test, train, ["mid_score", "final_score"], 3, "candidate_id", "neighbor_id", carry=["passed"])
    pred = majority_vote(nb, "candidate_id", "passed", [3]).select("candidate_id", "predicted")
    return test.select("candidate_id", "passed").join(pred, "candidate_id", "left").select(
        "candidate_id", "passed", "predicted")


def _labeled(spark, data_dir) -> DataFrame:
    return _candidates(spark, data_dir).where(F.col("hired").isNotNull())


def hiring_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of k-nearest-neighbour hiring predictions for k = 1..15.

    One search for the 15 nearest neighbours answers every k.
    """
    c = _labeled(spark, data_dir).withColumn("_test", is_test(F.col("candidate_id")))
    train = c.where(~F.col("_test")).select(F.col("candidate_id").alias("neighbor_id"), "school",
                                            "years_experience", "hired")
    test = c.where(F.col("_test")).select("candidate_id", "school", "years_experience", "hired")
    ks = list(range(1, 16))
    nb = knn(test, train, ["school", "years_experience"], max(ks), "candidate_id", "neighbor_id", carry=["hired"])
    votes = majority_vote(nb, "candidate_id", "hired", ks)
    scored = votes.join(test.select("candidate_id", F.col("hired").alias("_y")), "candidate_id")
    return scored.groupBy("k").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("predicted") == F.col("_y")).cast("double")).alias("accuracy")).select(
        "k", "test_rows", "accuracy")


HIRING_FEATURES = ["school", "years_experience"]


def hiring_index(candidates: DataFrame, k: int = 5) -> NeighborIndex:
    """The decided candidates by school and experience, ready for searches of up to k neighbours."""
    train = candidates.where(F.col("hired").isNotNull()).select(F.col("candidate_id").alias("neighbor_id"), *HIRING_FEATURES, "hired")
    return index_points(train, HIRING_FEATURES, k, "neighbor_id", carry=["hired"])


def hiring_decisions(valid: DataFrame, index: NeighborIndex, k: int = 5) -> DataFrame:
    """Five-nearest-neighbour hiring decision for validated hiring requests."""
    req = valid.select("request_id", "school", "year")
    vote = majority_vote(search_index(index, req, ["school", "year"], k, "request_id"), "request_id", "hired", [k]).select("request_id", "predicted")
    return req.join(vote, "request_id", "left").select(
        "request_id", "school", "year",
        F.when(F.col("predicted") == 1, F.lit(HIRED_TEXT)).otherwise(F.lit(NOT_HIRED_TEXT)).alias("hired"))


def hiring_knn_service(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answers every valid hiring request; rejected requests go to a quarantine table."""
    target = out_dir or artifact_dir(spark, "hiring_knn_service")
    req = read_table(spark, data_dir, "score_requests").where(F.col("endpoint") == "hiring").dropDuplicates(
        ["request_id"])
    checked = validate_requests(req).checkpoint()
    checked.where(~F.col("valid")).select("request_id", "endpoint", "error").write.mode("overwrite").parquet(
        f"{target}/quarantine")
    return hiring_decisions(checked.where(F.col("valid")), hiring_index(_candidates(spark, data_dir)))


SMOTE_FEATURES = ["school", "years_experience", "mid_score", "final_score"]


def smote(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Synthetic minority candidates between a minority point and one of its 5 nearest
    minority neighbours, until the hired classes balance.  Only the new rows are returned.

    Draw j takes source number hash(seed, j) mod m, its neighbour of rank
    1 + hash mod 5 (among those found), and u from a third hash; all are joins on
    numbers, so draws spread over the cluster.
    """
    train = _labeled(spark, data_dir).where(~is_test(F.col("candidate_id"))).select(
        "candidate_id", "hired", *[F.col(c).cast("double").alias(c) for c in SMOTE_FEATURES])
    counts = class_counts(train, "hired")
    schema = ("source_id bigint, neighbor_id bigint, hired int, school double, years_experience double, "
              "mid_score double, final_score double")
    if len(counts) < 2:
        return spark.createDataFrame([], schema)
    (minority, m), (_, big) = sorted(counts.items(), key=lambda kv: (kv[1], kv[0]))
    deficit = big - m
    if deficit == 0 or m < 2:
        return spark.createDataFrame([], schema)
    mino = train.where(F.col("hired") == minority)
    nb = knn(mino, mino.withColumnRenamed("candidate_id", "neighbor_id"), SMOTE_FEATURES, k + 1,
             "candidate_id", "neighbor_id")
    others = nb.where(F.col("candidate_id") != F.col("neighbor_id"))
    w_rank = F.row_number().over(Window.partitionBy("candidate_id").orderBy("rank"))
    others = others.withColumn("_nr", w_rank).where(F.col("_nr") <= k)
    n_nb = others.groupBy("candidate_id").agg(F.count(F.lit(1)).alias("_nn"))
    h = split_hash(F.col("candidate_id"), seed)
    numbered = running_totals(mino.withColumn("_h", h).withColumn("_hb", F.shiftright("_h", 50))
                              .withColumn("_g", F.lit(0)), ["_g"], "_hb", [F.col("_h"), F.col("candidate_id")],
                              {"_idx": F.lit(1).cast("long")})
    numbered = numbered.select((F.col("_idx") - 1).alias("_idx"), F.col("candidate_id").alias("source_id"))
    draws = spark.range(deficit).select(
        F.col("id").alias("_j"), F.pmod(split_hash(F.col("id"), seed + 1), F.lit(m)).alias("_idx"),
        split_hash(F.col("id"), seed + 2).alias("_hn"),
        (split_hash(F.col("id"), seed + 3).cast("double") / F.lit(float(1 << 60))).alias("u"))
    src = draws.join(numbered, "_idx").join(n_nb.withColumnRenamed("candidate_id", "source_id"), "source_id")
    src = src.withColumn("_nr", (F.pmod(F.col("_hn"), F.col("_nn")) + 1).cast("int"))
    pick = src.join(others.select(F.col("candidate_id").alias("source_id"), "_nr", "neighbor_id"), ["source_id", "_nr"])
    a = mino.select(F.col("candidate_id").alias("source_id"), *[F.col(c).alias(f"s_{c}") for c in SMOTE_FEATURES])
    b = mino.select(F.col("candidate_id").alias("neighbor_id"), *[F.col(c).alias(f"n_{c}") for c in SMOTE_FEATURES])
    rows = pick.join(a, "source_id").join(b, "neighbor_id")
    return rows.select("source_id", "neighbor_id", F.lit(int(minority)).alias("hired"), *[
        (F.col(f"s_{c}") + F.col("u") * (F.col(f"n_{c}") - F.col(f"s_{c}"))).alias(c) for c in SMOTE_FEATURES])
