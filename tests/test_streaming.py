"""Stream jobs equal the batch jobs, drop repeated deliveries, and resume after a stop."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens.plans import hiring, models
from orderlens.streaming import scoring as S
from tests.conftest import sf_dir


def _chunks(spark, d, folder, parts):
    """Writes score_requests as numbered files, in received_at order, for a file stream."""
    req = spark.read.parquet(f"{d}/score_requests.parquet")
    n = req.count()
    ordered = req.withColumn("_i", F.row_number().over(Window.orderBy("received_at", "request_id")))
    step = n // parts + 1
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"stage{i}")
        ordered.where((F.col("_i") > i * step) & (F.col("_i") <= (i + 1) * step)).drop("_i").coalesce(1).write.parquet(p)
        f = [x for x in os.listdir(p) if x.endswith(".parquet")][0]
        paths.append((os.path.join(p, f), os.path.join(folder, "src", f"score_requests_{i:03d}.parquet")))
    os.makedirs(os.path.join(folder, "src"), exist_ok=True)
    return paths


def test_hiring_stream_resumes_and_matches_batch(spark, scratch_dir):
    d = sf_dir("sf0.01")
    folder = os.path.join(scratch_dir, "hstream")
    os.makedirs(folder, exist_ok=True)
    paths = _chunks(spark, d, folder, 3)
    import shutil
    for a, b in reversed(paths[1:]):  # the newest requests arrive first
        shutil.copyfile(a, b)
    out = os.path.join(folder, "out")
    first = S.stream_hiring_decisions(spark, d, out_dir=out, source_dir=os.path.join(folder, "src")).count()
    shutil.copyfile(*paths[0])
    # a repeated delivery of an already processed file arrives as a new file
    shutil.copyfile(paths[1][0], os.path.join(folder, "src", "score_requests_900.parquet"))
    got = S.stream_hiring_decisions(spark, d, out_dir=out, source_dir=os.path.join(folder, "src"))
    rows = got.collect()
    assert first <= len(rows)
    assert len({r["request_id"] for r in rows}) == len(rows)
    want = hiring.hiring_knn_service(spark, d, out_dir=os.path.join(folder, "batch")).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, want))


def test_credit_stream_matches_batch(spark, scratch_dir):
    d = sf_dir("sf0.01")
    folder = os.path.join(scratch_dir, "cstream")
    batch = models.credit_approval_service(spark, d, out_dir=os.path.join(folder, "svc"))
    want = batch.collect()
    got = S.stream_credit_decisions(spark, d, out_dir=os.path.join(folder, "out"),
                                    model_dir=os.path.join(folder, "svc", "model")).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_stream_reads_a_folder_of_parts_newest_first(spark, scratch_dir):
    d, folder = sf_dir("sf0.01"), os.path.join(scratch_dir, "parts")
    requests = spark.read.parquet(f"{d}/score_requests.parquet")
    requests.repartitionByRange(6, F.desc("received_at")).write.parquet(f"{folder}/score_requests.parquet")
    got = [r["request_id"] for b in [S.request_stream(spark, folder, files_per_batch=1)] for r in _drain(b, folder)]
    assert sorted(got) == sorted(r["request_id"] for r in requests.where("endpoint = 'hiring'").select("request_id").distinct().collect())


def _drain(stream, folder):
    """Every request that the stream passes on for scoring, valid or not."""
    S._run(stream, "hiring", lambda valid: valid.select("request_id"), f"{folder}/out")
    spark = stream.sparkSession
    return (spark.read.parquet(f"{folder}/out/decisions").select("request_id")
            .union(spark.read.parquet(f"{folder}/out/quarantine").select("request_id")).collect())
