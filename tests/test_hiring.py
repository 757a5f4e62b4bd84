"""Nearest-neighbour candidate jobs against brute-force SQL, and SMOTE's laws."""

import math

import pytest
from pyspark.sql import functions as F

from orderlens.plans import hiring as J
from orderlens.plans import hiring_sql as S
from tests.conftest import sf_dir
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_exam_pass_knn(spark, sf):
    d = sf_dir(sf)
    assert_same(J.exam_pass_knn(spark, d), duck(d), S.EXAM_PASS_KNN_SQL, ["candidate_id"])


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_hiring_k_sweep(spark, sf):
    d = sf_dir(sf)
    assert_same(J.hiring_k_sweep(spark, d), duck(d), S.HIRING_K_SWEEP_SQL, ["k"])


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_hiring_knn_service(spark, sf, scratch_dir):
    d = sf_dir(sf)
    got = J.hiring_knn_service(spark, d, out_dir=f"{scratch_dir}/hks_{sf}")
    assert_same(got, duck(d), S.HIRING_KNN_SERVICE_SQL, ["request_id"])


def test_smote_laws(spark):
    d = sf_dir("sf0.01")
    rows = J.smote(spark, d).collect()
    c = spark.read.parquet(f"{d}/candidates.parquet").where("hired IS NOT NULL")
    c = c.where(~(F.conv(F.substring(F.md5(F.concat(F.lit("42:"), F.col("candidate_id").cast("string"))), 1, 15),
                         16, 10).cast("bigint") % 100 < 20))
    counts = {r["hired"]: r["count"] for r in c.groupBy("hired").count().collect()}
    (mino, m), (_, big) = sorted(counts.items(), key=lambda kv: (kv[1], kv[0]))
    assert len(rows) == big - m
    pts = {r["candidate_id"]: [float(r[f]) for f in J.SMOTE_FEATURES]
           for r in c.where(F.col("hired") == mino).collect()}
    for r in rows:
        assert r["hired"] == mino
        s, n = pts[r["source_id"]], pts[r["neighbor_id"]]
        assert r["source_id"] != r["neighbor_id"]
        # neighbour is among the 5 nearest other minority points
        order = sorted((math.dist(s, p), i) for i, p in pts.items() if i != r["source_id"])
        assert (math.dist(s, n), r["neighbor_id"]) in order[:5]
        x = [r[f] for f in J.SMOTE_FEATURES]
        us = {round((xi - si) / (ni - si), 9) for xi, si, ni in zip(x, s, n) if ni != si}
        assert len(us) <= 1 and all(-1e-9 <= u <= 1 + 1e-9 for u in us)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, J.smote(spark, d).collect()))
