"""The mix of sources on small sources and on documents with further columns."""

import random

from pyspark.sql import functions as F

from orderlens.llm import mixing


def test_small_sources_come_near_their_targets(spark):
    rng = random.Random(1)
    data = []
    for s in range(60):
        for d in range(rng.randint(1, 4)):
            data.append((len(data), " ".join(["word"] * rng.randint(50, 200)), f"s{s:02d}"))
    docs = spark.createDataFrame(data, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")).collect()
    assert len(got) == 60 and {r.target >= 2 * r["size"] for r in got} == {True, False}
    assert all(abs(r.taken - r.target) <= 0.05 * r.target for r in got)


def test_further_columns_pass_through_the_mix(spark):
    names = ["size", "first", "target", "blocks", "block", "taken", "_source", "_key", "_rest"]
    docs = spark.createDataFrame([(i, "some words here " * 50, "ab"[i % 2], *[f"{n} {i}" for n in names]) for i in range(20)],
                                 "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() >= 20
    assert all(r[n] == f"{n} {r.doc_id}" for r in mixed.collect() for n in names)
