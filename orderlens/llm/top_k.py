"""Exact top-k search by columnar branch and bound.

Vectors lie dimension by dimension.  Scores grow one block of dimensions at a time; after
each block a candidate is dropped once its score plus the most that the remaining
dimensions can add (the product of both remaining norms) stays under the k-th best score
found so far.  Queries are taken in blocks of bounded size that travel to the candidates,
which never move; only each task's k best per query are shuffled.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.common import prepare


def _matrix(column) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64)


def _rest(v: np.ndarray, cuts: list[int]) -> np.ndarray:
    """Norm of what lies beyond each cut, one row per cut."""
    return np.stack([np.sqrt((v[:, c:] ** 2).sum(axis=1)) for c in cuts])


def _merge(score, ids, more, more_ids, k):
    score, ids = np.concatenate([score, more]), np.concatenate([ids, more_ids])
    best = np.lexsort((ids, -score))[:k]
    return score[best], ids[best]


def search_block(query_ids, queries, batches, k: int, step: int = 16):
    """The k best candidates of each query over all batches of (ids, vectors)."""
    dims = queries.shape[1]
    cuts = [*range(step, dims, step), dims]
    query_rest = _rest(queries, cuts)
    best = [(np.empty(0), np.empty(0, np.int64)) for _ in query_ids]
    for ids, vectors in batches:
        columns = np.ascontiguousarray(vectors.T)
        rest = _rest(vectors, cuts)
        start = queries[:, :cuts[0]] @ columns[:cuts[0]]
        for q, own in enumerate(query_ids):
            score, alive = start[q], None
            floor = best[q][0][-1] if len(best[q][0]) == k else -np.inf
            for j, cut in enumerate(cuts):
                if j:
                    score = score + queries[q, cuts[j - 1]:cut] @ columns[cuts[j - 1]:cut, alive]
                reach = score + query_rest[j, q] * (rest[j] if alive is None else rest[j, alive]) * (1 + 1e-9) + 1e-6
                keep = np.flatnonzero(reach >= floor)
                alive = keep if alive is None else alive[keep]
                score = score[keep]
                if not len(alive):
                    break
            other = ids[alive] != own
            if other.any():
                best[q] = _merge(*best[q], score[other], ids[alive][other], k)
    return best


def top_k(vectors: DataFrame, queries, k: int = 5, scale: int = 256, block_rows: int = 4096) -> DataFrame:
    """query_id, rank, vec_id and score: each query row's k highest integer inner products with the other rows.

    Components x become floor(scale * x).  `queries` is a condition on vec_id.  Ties go to
    the smaller vec_id.  Vectors that are null, empty, or hold null or non-finite components
    take no part; vectors of another length are compared with their own kind only; repeated
    rows count once; an empty table gives an empty result.  Scores are exact below 2**53.
    """
    spark = vectors.sparkSession
    prepare(spark)
    whole = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = (vectors.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & whole)
             .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"))
             .distinct().checkpoint())
    asked = clean.where(queries)
    blocks = -(-asked.count() // block_rows)
    schema = "query_id long, vec_id long, score long"
    found = []
    for b in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).toArrow()
        for dims in sorted(set(map(len, rows.column("v").to_pylist()))):
            own = rows.filter(pa.compute.equal(pa.compute.list_value_length(rows.column("v")), dims))
            sent = spark.sparkContext.broadcast((own.column("vec_id").to_numpy(), _matrix(own.column("v"))))

            def search(batches, sent=sent):
                ids, q = sent.value
                own = ((x.column("vec_id").to_numpy(), _matrix(x.column("v")))
                       for b in batches for at in range(0, b.num_rows, 2048) for x in [b.slice(at, 2048)])
                best = search_block(ids, q, own, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, [len(s) for s, _ in best])),
                     pa.array(np.concatenate([i for _, i in best])),
                     pa.array(np.concatenate([s for s, _ in best]).astype(np.int64))], ["query_id", "vec_id", "score"])

            found.append(clean.where(F.size("v") == dims).mapInArrow(search, schema))
    out = reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (out.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all embeddings."""
    return top_k(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id % 50 = 0")
