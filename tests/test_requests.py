"""Request validation against reference SQL, and on hand-made bodies."""

import pytest
from pyspark.sql import functions as F

from orderlens.operators.drift import feature_drift
from orderlens.operators.requests import validate_requests
from orderlens.plans import requests as J
from orderlens.plans import requests_sql as S
from tests.conftest import sf_dir
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_request_validation_matches_sql(spark, sf, scratch_dir):
    d = sf_dir(sf)
    got = J.request_validation(spark, d, out_dir=f"{scratch_dir}/req_{sf}")
    # the error wording is open; compare whether an error is present
    got = got.withColumn("error", F.when(F.col("error").isNotNull(), F.lit("rejected")))
    assert_same(got, duck(d), S.REQUEST_VALIDATION_SQL, ["request_id"])


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_request_drift_matches_sql(spark, sf):
    d = sf_dir(sf)
    assert_same(J.request_drift(spark, d), duck(d), S.REQUEST_DRIFT_SQL, ["endpoint", "month", "feature"])


def test_drift_of_equal_shares_and_without_training_rows(spark):
    sent = spark.createDataFrame([("a", 1, "x", v) for v in (1.0, 2.0)] + [("a", 2, "x", 5.0), ("b", 1, "x", 1.0)],
                                 "endpoint string, month int, feature string, value double")
    training = spark.createDataFrame([("a", "x", v) for v in (1.0, 2.0, 1.0, 2.0)], "endpoint string, feature string, value double")
    got = {(r["endpoint"], r["month"]): (r["requests"], r["training_mean"], r["drift"]) for r in feature_drift(sent, training).collect()}
    assert got == {("a", 1): (2, 1.5, 0.0), ("a", 2): (1, 1.5, 1.0), ("b", 1): (1, None, None)}


def test_hand_made_bodies(spark):
    # made-up request bodies for the test
    rows = [
        (1, "credit", '{"age": 41, "income": 8.42, "credit_score": 593, "has_default": 0}'),
        (2, "credit", '{"age": "41", "income": "8.5", "credit_score": 593.0, "has_default": 0, "note": "x"}'),
        (3, "credit", '{"age": 41.5, "income": 8, "credit_score": 593, "has_default": 0}'),
        (4, "credit", '{"age": 41, "income": 8, "credit_score": 593'),
        (5, "credit", '{"age": 41, "income": null, "credit_score": 593, "has_default": 0}'),
        (6, "hiring", '{"school": 2.7, "year": "3"}'),
        (7, "hiring", '{"school": "2.0", "year": 3}'),
        (8, "hiring", None),
        (9, "hiring", '[1, 2]'),
        (10, "credit", '{"age": "abc", "income": 8, "credit_score": 593, "has_default": 0}'),
    ]
    df = spark.createDataFrame(rows, "request_id long, endpoint string, body string")
    got = {r["request_id"]: r for r in validate_requests(df).collect()}
    assert got[1]["valid"] and got[1]["age"] == 41 and got[1]["income"] == 8.42
    assert got[2]["valid"] and got[2]["age"] == 41 and got[2]["income"] == 8.5 and got[2]["credit_score"] == 593
    assert not got[3]["valid"] and got[3]["age"] is None
    assert not got[4]["valid"] and not got[5]["valid"] and not got[10]["valid"]
    assert got[6]["valid"] and got[6]["school"] == 2 and got[6]["year"] == 3 and got[6]["age"] is None
    assert not got[7]["valid"] and not got[8]["valid"] and not got[9]["valid"]
    assert all((r["error"] is None) == r["valid"] for r in got.values())
