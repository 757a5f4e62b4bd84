"""Bit-plane clustering against plain integer k-means."""

import hashlib

import numpy as np
import pytest

from orderlens.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, planes int"


def _plain(rows, clusters, rounds):
    """Clusters, distances and centroids of (vec_id, vector) rows, by whole distances."""
    v = np.array([np.floor(256 * np.array(x, np.float32).astype(float)) for _, x in rows]).astype(np.int64)
    order = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"2:{rows[i][0]}".encode()).hexdigest(), v[i].tolist()))
    c = v[order[:clusters]].copy()
    far = lambda: ((v[:, None] - c[None]) ** 2).sum(axis=2)
    for _ in range(rounds):
        own = far().argmin(axis=1)
        for k in set(own):
            c[k] = v[own == k].sum(axis=0) // (own == k).sum()
    return far().argmin(axis=1), far().min(axis=1), c


def test_inner_products_are_exact():
    rng = np.random.default_rng(1)
    for planes in (2, 9, 20):
        a, b = (rng.integers(-(1 << planes - 1), 1 << planes - 1, (n, 64)) for n in (50, 7))
        assert (centroids.inner_products(*(centroids.to_planes(x, planes) for x in (a, b))) == a @ b.T).all()


def test_clusters_equal_plain_k_means(spark):
    rng = np.random.default_rng(2)
    good = [(i, [float(x) for x in rng.normal(size=64)]) for i in range(300)]
    good += [(300 + i, good[5][1]) for i in range(100)] + [good[9], good[9]]
    bad = [(900, None), (901, []), (902, [1.0] * 63), (903, [float("nan")] + [0.0] * 63), (904, [float("inf")] * 64), (905, [None] * 64)]
    table = spark.createDataFrame([(*r, "x", 1) for r in good + bad], SCHEMA).repartition(5)
    got = centroids.clustered_vectors(table, clusters=12, rounds=3).collect()
    own, distance, c = _plain(good, 12, 3)
    marks = [hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for x in c.tolist()]
    want = [(i, k, d, distance[own == k].sum(), distance.sum(), marks[k]) for (i, _), k, d in zip(good, own, distance)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_few_no_and_oversized_vectors(spark, tmp_path):
    one = spark.createDataFrame([(1, [0.5] * 64, "x", 1), (2, [-0.5] * 64, "x", 1)], SCHEMA)
    assert sorted((r.vec_id, r.distance, r.inertia) for r in centroids.clustered_vectors(one).collect()) == [(1, 0, 0), (2, 0, 0)]
    assert centroids.clustered_vectors(one.where("false")).count() == 0
    with pytest.raises(ValueError):
        centroids.clustered_vectors(spark.createDataFrame([(1, [1e9] * 64, "x", 1)], SCHEMA))
    one.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert centroids.embedding_clusters(spark, str(tmp_path)).count() == 2
