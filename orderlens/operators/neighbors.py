"""Exact k-nearest-neighbour search in a partition of space that can be saved.

Points are first collapsed to distinct coordinates, each keeping its k smallest ids, so
piles of equal points never multiply the work; equal queries are searched once.  Median
cuts of a bounded sample split space into boxes of about equally many points.  A query
meets the points of the nearest box, then only those boxes that are nearer than its k-th
neighbour so far.  Ties are broken by point id, so the answer equals a brute-force sort on
(distance, id).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from orderlens.operators.boxes import cut_tree, gaps, nearest, place
from orderlens.session import checkpoint_dir, ship_package

#: Boxes are cut from a sample of this many points, and never outnumber MOST_BOXES.
SAMPLE, MOST_BOXES = 1 << 16, 1 << 12
#: Queries that one task searches in one box.
QUERIES_PER_TASK = 1 << 14


def squared_distance(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """Sum of squared coordinate differences, always summed in dimension order."""
    return reduce(lambda acc, t: acc + t, [(x - y) * (x - y) for x, y in zip(a, b)])


def distance(a: Sequence[Column], b: Sequence[Column]) -> Column:
    return F.sqrt(squared_distance(a, b))


def _xs(d: int, prefix: str) -> list[str]:
    return [f"{prefix}{i}" for i in range(d)]


def compress_points(points: DataFrame, dims: Sequence[str], pid: str, k: int,
                    carry: Sequence[str] = ()) -> DataFrame:
    """Distinct coordinates with the k smallest ids there (and carried columns) as a list."""
    d = len(dims)
    xs = _xs(d, "_p")
    pts = points.select(F.col(pid).alias("_pid"), *[F.col(c).alias(f"_c_{c}") for c in carry],
                        *[(F.col(c).cast("double") + 0.0).alias(x) for c, x in zip(dims, xs)])
    w = Window.partitionBy(*xs).orderBy("_pid")
    top = pts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    return top.groupBy(*xs).agg(
        F.sort_array(F.collect_list(F.struct("_pid", *[f"_c_{c}" for c in carry]))).alias("_ids"))


@dataclass
class NeighborIndex:
    """Distinct points with their box, and the boxes' corners and sizes."""

    points: DataFrame
    boxes: np.ndarray  # one row per box: number, points, lowest corner, highest corner
    pid: str
    carry: tuple[str, ...]

    def save(self, path: str) -> None:
        self.points.write.partitionBy("_box").parquet(f"{path}/points")
        spark = self.points.sparkSession
        spark.createDataFrame([(row,) for row in self.boxes.tolist()], "box array<double>").write.parquet(f"{path}/boxes")

    @classmethod
    def load(cls, spark: SparkSession, path: str, pid: str, carry: Sequence[str] = ()) -> "NeighborIndex":
        boxes = np.array([r[0] for r in spark.read.parquet(f"{path}/boxes").collect()])
        return cls(spark.read.parquet(f"{path}/points"), boxes, pid, tuple(carry))


def _coordinates(batch, xs: Sequence[str]) -> np.ndarray:
    return np.stack([batch.column(x).to_numpy() for x in xs], axis=1)


def index_points(points: DataFrame, dims: Sequence[str], k: int, pid: str, carry: Sequence[str] = (),
                 points_per_box: int = 1 << 14) -> NeighborIndex:
    """An index that answers searches for up to k neighbours.  Points with a missing coordinate are left out."""
    spark = points.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    xs = _xs(len(dims), "_p")
    known = reduce(lambda a, b: a & b, (F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) for c in dims))
    distinct = compress_points(points.where(known), dims, pid, k, carry).checkpoint()
    n = distinct.count()
    depth = max(1, min(MOST_BOXES, n // points_per_box)).bit_length() - 1
    if depth:
        chosen = F.pmod(F.xxhash64(*xs), F.lit(1 << 40)) < int(min(1.0, SAMPLE / n) * (1 << 40))
        tree = cut_tree(_coordinates(distinct.where(chosen).select(*xs).toArrow(), xs), depth)

        def assign(batches):
            for b in batches:
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(place(tree, _coordinates(b, xs)), pa.int32())], [*b.schema.names, "_box"])

        placed = distinct.mapInArrow(assign, StructType([*distinct.schema.fields, StructField("_box", IntegerType())])).checkpoint()
    else:
        placed = distinct.withColumn("_box", F.lit(0))
    corners = placed.groupBy("_box").agg(F.count("*"), *(F.min(x) for x in xs), *(F.max(x) for x in xs)).collect()
    return NeighborIndex(placed, np.array([list(map(float, r)) for r in sorted(corners)]).reshape(len(corners), 2 + 2 * len(xs)), pid, tuple(carry))


def _meet(visits: DataFrame, index: NeighborIndex, qx: Sequence[str], px: Sequence[str], k: int) -> DataFrame:
    """The k best (query, distance, point) rows of every visit of a query to a box.

    A box that many queries visit is copied to as many tasks as they need.
    """
    spark = visits.sparkSession
    tasks = [(r["_box"], -(-r["count"] // QUERIES_PER_TASK)) for r in visits.groupBy("_box").count().collect()]

    def shared(table: DataFrame) -> DataFrame:
        if len(tasks) == 1:
            return table.withColumn("_tasks", F.lit(tasks[0][1]).cast("long"))
        return table.join(F.broadcast(spark.createDataFrame(tasks, "_box int, _tasks long")), "_box")  # at most one row per box

    mine = shared(visits).select("_box", *qx, F.pmod(F.xxhash64(*qx), "_tasks").alias("_task"))
    visited = shared(index.points.where(F.col("_box").isin([b for b, _ in tasks]))).select(
        "_box", *px, "_ids", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_tasks") - 1)).alias("_task"))

    def search(asked: pa.Table, points: pa.Table) -> pa.Table:
        points = points.combine_chunks()
        ids = points.column("_ids")
        first = pc.struct_field(pc.list_element(ids, 0), 0)
        points = points.take(pc.sort_indices(first))  # so that ties go to the smaller id
        best, far = nearest(_coordinates(points, px), _coordinates(asked, qx), k)
        row, rank = np.nonzero(np.isfinite(far))
        return pa.table([*(asked.column(x).take(row) for x in qx), pa.array(far[row, rank]), points.column("_ids").take(best[row, rank])],
                        [*qx, "_d", "_ids"])

    schema = StructType([*(StructField(x, DoubleType()) for x in (*qx, "_d")), index.points.schema["_ids"]])
    found = mine.groupBy("_box", "_task").cogroup(visited.groupBy("_box", "_task")).applyInArrow(search, schema)
    return found.select(*qx, "_d", F.explode("_ids").alias("_e"))


def search_index(index: NeighborIndex, queries: DataFrame, dims: Sequence[str], k: int, qid: str) -> DataFrame:
    """The k nearest points of every query: (qid, rank, pid, distance, carried columns).

    Equal distances are ordered by point id; duplicate points are separate points.  Fewer than k
    rows only when there are fewer than k points.  Queries with a missing coordinate get no rows.
    """
    spark = queries.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    d = len(dims)
    qx, px, boxes = _xs(d, "_q"), _xs(d, "_p"), index.boxes
    # Adding zero turns -0.0 into 0.0, the same place.
    asked = queries.select(F.col(qid).alias("_qid"), *[(F.col(c).cast("double") + 0.0).alias(x) for c, x in zip(dims, qx)])
    asked = asked.where(reduce(lambda a, b: a & b, (F.col(x).isNotNull() & ~F.isnan(x) for x in qx))).checkpoint()
    order = Window.partitionBy(*qx).orderBy("_d", "_e._pid")
    best = lambda found: found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def visit(further: bool):
        """Each query's first box, or all others within reach of its k-th neighbour so far."""
        usable = boxes[:, 1] >= k if (boxes[:, 1] >= k).any() else boxes[:, 1] > 0

        def run(batches):
            for whole in batches:
                for at in range(0, whole.num_rows, 1024):
                    b = whole.slice(at, 1024)
                    gap = gaps(_coordinates(b, qx)[:, None], boxes[None, :, 2:2 + d], boxes[None, :, 2 + d:])
                    home = np.where(usable, gap, np.inf).argmin(axis=1)
                    if further:
                        near = gap <= b.column("_reach").to_numpy()[:, None]
                        near[np.arange(len(home)), home] = False
                        rows, box = np.nonzero(near)
                    else:
                        rows, box = np.arange(len(home)), home
                    yield pa.RecordBatch.from_arrays([*(b.column(x).take(pa.array(rows)) for x in qx), pa.array(boxes[box, 0].astype(np.int32))], [*qx, "_box"])
        return run

    schema = ", ".join(f"{x} double" for x in qx) + ", _box int"
    distinct = asked.select(*qx).distinct()
    if len(boxes) <= 1:
        top = best(_meet(distinct.withColumn("_box", F.lit(0)), index, qx, px, k))
    else:
        top = best(_meet(distinct.mapInArrow(visit(False), schema), index, qx, px, k)).drop("rank").checkpoint()
        reach = top.groupBy(*qx).agg(F.when(F.count("*") >= k, F.max("_d")).otherwise(float("inf")).alias("_reach"))
        more = reach.mapInArrow(visit(True), schema).checkpoint()
        top = best(top.unionByName(_meet(more, index, qx, px, k)))
    return asked.join(top, list(qx)).select(F.col("_qid").alias(qid), "rank", F.col("_e._pid").alias(index.pid), F.col("_d").alias("distance"),
                                            *[F.col(f"_e._c_{c}").alias(c) for c in index.carry])


def knn(queries: DataFrame, points: DataFrame, dims: Sequence[str], k: int, qid: str, pid: str,
        query_dims: Sequence[str] | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """The k nearest points of every query, from an index made for this one search (see search_index)."""
    return search_index(index_points(points, dims, k, pid, carry), queries, query_dims or dims, k, qid)


def majority_vote(neighbors: DataFrame, qid: str, label: str, ks: Sequence[int]) -> DataFrame:
    """Majority label among the first k neighbours for each k in `ks`; a tie votes 0.

    Each neighbour of rank r votes for every k >= r, so all k are answered from one search.
    """
    kk = F.explode(F.filter(F.array(*[F.lit(int(k)) for k in ks]), lambda k: k >= F.col("rank"))).alias("k")
    votes = neighbors.select(qid, label, kk).groupBy(qid, "k").agg(
        F.sum(F.col(label).cast("long")).alias("_ones"), F.count(F.lit(1)).alias("_n"))
    return votes.select(qid, F.col("k").cast("int").alias("k"),
                        (F.col("_ones") * 2 > F.col("_n")).cast("int").alias("predicted"))
