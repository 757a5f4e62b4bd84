"""Exact k-means on small integers by bit planes.

Bit b of all 64 components of a vector lies in one 64-bit word, its b-th plane.  The inner
product of two vectors is then a weighted sum of the bits that their planes share, counted
in whole words, and squared distances follow exactly from it.  Vectors stay where they are;
each round returns only sums and counts of every cluster.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import prepare

DIMS = 64
#: Largest number of planes with which a squared distance is sure to fit 64 bits.
MOST_PLANES = 28


def to_planes(vectors: np.ndarray, planes: int) -> np.ndarray:
    """Two's-complement bit planes of integer vectors, lowest first: (rows, planes) words."""
    return np.stack([np.packbits((vectors >> b & 1).astype(np.uint8), axis=1, bitorder="little").view("<u8")[:, 0]
                     for b in range(planes)], axis=1)


def weights(planes: int) -> np.ndarray:
    """What a bit of each plane is worth; the highest plane carries the sign."""
    w = 1 << np.arange(planes, dtype=np.int64)
    w[-1] *= -1
    return w


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of a with all rows of b, both as bit planes."""
    worth = weights(a.shape[1])
    out = np.zeros((len(a), len(b)), np.int64)
    for i, w in enumerate(worth):
        row = np.zeros_like(out)
        for j, v in enumerate(worth):
            row += v * np.bitwise_count(a[:, i, None] & b[None, :, j]).astype(np.int64)
        out += w * row
    return out


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (ties: the smaller) and the squared distance to it, for rows as bit planes."""
    own = to_planes(centroids, rows.shape[1])
    worth = weights(rows.shape[1])
    norm = np.zeros(len(rows), np.int64)
    for i, w in enumerate(worth):
        for j, v in enumerate(worth):
            norm += w * v * np.bitwise_count(rows[:, i] & rows[:, j]).astype(np.int64)
    far = norm[:, None] - 2 * inner_products(rows, own) + (centroids ** 2).sum(axis=1)
    best = far.argmin(axis=1)
    return best, far[np.arange(len(rows)), best]


def _blocks(batches, size: int = 4096):
    for b in batches:
        for at in range(0, b.num_rows, size):
            part = b.slice(at, size)
            yield part, np.frombuffer(b"".join(part.column("planes").to_pylist()), "<u8").reshape(part.num_rows, -1)


def clustered_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, scale: int = 256, seed: int = 2) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia and centroid_sha256 of every 64-component vector.

    Components x become floor(scale * x).  The first centroids are the vectors whose
    `<seed>:<vec_id>` has the smallest SHA-256.  Vectors that are null, of another length, or
    hold null or non-finite components take no part.  Repeated rows count each time; with fewer
    vectors than `clusters` there are fewer clusters; an empty table gives an empty result;
    further columns play no part.  Components too large for exact 64-bit distances raise an error.
    """
    spark = vectors.sparkSession
    prepare(spark)
    whole = (F.size("embedding") == DIMS) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col("embedding").isNotNull()).where(whole).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"))
    out = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    most = kept.agg(F.max(F.greatest(F.array_max("v"), -F.array_min("v")))).first()[0]
    if most is None:
        return spark.createDataFrame([], out)
    planes = int(most).bit_length() + 1
    if planes > MOST_PLANES:
        raise ValueError(f"components up to {most} are too large for exact distances")

    def pack(batches):
        for b in batches:
            v = b.column("v").flatten().to_numpy().reshape(-1, DIMS)
            words = to_planes(v, planes)
            yield pa.RecordBatch.from_arrays([b.column("vec_id"), pa.array([w.tobytes() for w in words], pa.binary())], ["vec_id", "planes"])

    packed = kept.mapInArrow(pack, "vec_id long, planes binary").checkpoint()
    first = kept.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "v").limit(clusters)
    centroids = np.array([r["v"] for r in first.select("v").collect()], np.int64)

    def tally(centroids):
        def add(batches):
            number, total = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), planes * DIMS), np.int64)
            for _, rows in _blocks(batches):
                own = nearest(rows, centroids)[0][None, :] == np.arange(len(centroids))[:, None]
                bits = np.unpackbits(rows.view("u1"), axis=1, bitorder="little")
                number += own.sum(axis=1)
                total += (own.astype(np.float32) @ bits.astype(np.float32)).astype(np.int64)
            sums = np.einsum("cpd,p->cd", total.reshape(-1, planes, DIMS), weights(planes))
            used = np.flatnonzero(number)
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(number[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
                                             ["cluster", "n", "sums"])

        return packed.mapInArrow(add, "cluster int, n long, sums array<long>").groupBy("cluster").agg(
            F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[d]) for d in range(DIMS))).alias("sums"))

    for _ in range(rounds):
        moved = centroids.copy()
        for r in tally(centroids).collect():  # one row per cluster
            moved[r["cluster"]] = [s // r["n"] for s in r["sums"]]
        centroids = moved

    def assign(batches):
        for part, rows in _blocks(batches):
            best, distance = nearest(rows, centroids)
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(best, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = packed.mapInArrow(assign, "vec_id long, cluster int, distance long").checkpoint()
    inertia = {r[0]: r[1] for r in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    marks = [(c, i, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for c, i in inertia.items()]
    summary = spark.createDataFrame(marks, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(summary), "cluster").select(*(c.split()[0] for c in out.split(", ")))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty clusters of all embeddings."""
    return clustered_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
