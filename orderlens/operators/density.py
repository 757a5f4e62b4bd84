"""Density segmentation: the k-distance curve, its knee, and DBSCAN.

* The knee walk is restated as column logic over the curve: each position learns the
  nearest local maximum and minimum at or above it, value included, from running minima
  over blocks, and the knee is an aggregate over the positions where the walk would stop.
* DBSCAN reads core points off an exact nearest-neighbour search, contracts core
  points sharing a small grid cell (all mutual neighbours), links cells by box
  distance, halving boxes that straddle eps until a close pair is found, finds clusters as
  connected components, and attaches border points to the adjacent cluster with the smallest
  number.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.neighbors import distance, knn
from orderlens.operators.ranking import log_bucket, sequence_number, text_bucket
from orderlens.session import checkpoint_dir, ship_package

BLOCK = 1 << 16


def _next_extrema(curve: DataFrame) -> DataFrame:
    """Positions of a curve (i, D; i dense from 0) with D of the position before, and the nearest local
    maximum and minimum at or above each, as structs that carry their D along.

    Windows run over blocks that hold one more position on either side; a small table with one
    row per block tells what follows it.  Minima run from the top down, so each position adds one
    value to the minimum so far instead of reading all that follow it again.
    """
    blocks = F.array_distinct(F.array(*(F.floor((F.col("i") + s) / BLOCK).cast("long") for s in (0, 1, -1))))
    own = F.floor(F.col("i") / BLOCK).cast("long")
    at = Window.partitionBy("_b").orderBy("i")
    c = (curve.select("i", "D", F.explode(blocks).alias("_b")).withColumn("below", F.lag("D").over(at))
         .withColumn("above", F.lead("D").over(at)).where(F.col("_b") == own))
    beats = {"up": lambda x: F.col("D") >= x, "down": lambda x: F.col("D") <= x}
    ends = {n: F.when(F.coalesce(f(F.col("below")), F.lit(True)) & F.coalesce(f(F.col("above")), F.lit(True)), F.struct("i", "D"))
            for n, f in beats.items()}
    down = Window.partitionBy("_b").orderBy(F.desc("i")).rowsBetween(Window.unboundedPreceding, 0)
    c = c.withColumns({n: F.min(e).over(down) for n, e in ends.items()})
    after = Window.orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    later = c.groupBy("_b").agg(*(F.min(n).alias(n) for n in beats)).select("_b", *(F.min(n).over(after).alias(f"later_{n}") for n in beats))
    return c.join(later, "_b").select("i", "D", "below", *(F.coalesce(n, f"later_{n}").alias(n) for n in beats))


def knee(curve: DataFrame, pos: str = "position", value: str = "k_distance") -> DataFrame:
    """Knee of an increasing curve (Kneedle, sensitivity 1) walked from the top down.

    x_i = i / (n - 1), y_i scaled to [0, 1], D_i = x_i - y_i.  Walking i from n - 1
    down, a local maximum m sets candidate m and threshold D_m - 1/(n - 1), a later
    local minimum resets the threshold to 0, and the walk stops with the candidate at
    the first i where D_(i-1) falls below the threshold.  Without a stop, the position
    of the largest D (ties to the larger position).  One row: knee_position, eps.
    """
    checkpoint_dir(curve.sparkSession)
    curve = curve.select(pos, value).checkpoint()
    st = curve.agg(F.count(F.lit(1)).alias("n"), F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    n, lo, hi = st["n"], st["lo"], st["hi"]
    spark = curve.sparkSession
    empty = spark.createDataFrame([(None, None)], "knee_position bigint, eps double")
    if n is None or n < 3 or hi == lo:
        return empty
    c = curve.select(F.col(pos).alias("i"), F.col(value).alias("d"))
    c = c.withColumn("D", F.col("i") / F.lit(float(n - 1)) - (F.col("d") - F.lit(lo)) / F.lit(hi - lo))
    # Position 0 has nothing below it, so no walk stops there.
    walk = _next_extrema(c.select("i", "D"))
    threshold = F.when(F.col("down.i") <= F.col("up.i"), F.lit(0.0)).otherwise(F.col("up.D") - F.lit(1.0 / (n - 1)))
    agg = walk.agg(F.max_by("up.i", F.when(F.col("below") < threshold, F.col("i"))).alias("k1"),
                   F.max_by("i", F.struct("D", "i")).alias("k2")).first()
    kp = agg["k1"] if agg["k1"] is not None else agg["k2"]
    eps = curve.where(F.col(pos) == kp).select(F.col(value)).first()[0]
    return spark.createDataFrame([(int(kp), float(eps))], "knee_position bigint, eps double")


def _stars(batches):
    """Links every node of a task's links a, b to the smallest node it is connected with there."""
    if not (own := [b for b in batches if len(b)]):
        return
    links = pa.Table.from_batches(own)
    ends = pa.chunked_array(links["a"].chunks + links["b"].chunks).combine_chunks().dictionary_encode()
    order = pc.sort_indices(ends.dictionary).to_numpy()
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    a, b = rank[ends.indices.to_numpy()].reshape(2, -1)
    root = np.arange(len(order), dtype=np.int64)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != (further := root[root])).any():
            root = further
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    below = np.flatnonzero(root != np.arange(len(root)))
    named = [ends.dictionary.take(pa.array(order[x])) for x in (below, root[below])]
    yield from pa.table(named, names=["a", "b"]).to_batches(1 << 16)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component label = smallest node id of each component (nodes: _node; edges: src, dst, in either direction or both).

    Links point from the larger to the smaller id and are dealt out by the larger one.  Each
    task replaces its links by stars around the smallest nodes, then every link jumps to the
    smallest node that its lower end is linked to.  Neither step adds links or parts a
    component.  Graphs that fit one task are settled by the first step.
    """
    checkpoint_dir(nodes.sparkSession)
    ship_package(nodes.sparkSession)
    kind = nodes.schema["_node"].dataType.simpleString()
    links = edges.where("src <> dst").select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
    while True:
        links = links.repartition("a").mapInArrow(_stars, f"a {kind}, b {kind}").checkpoint()
        up = links.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("_up"), F.count("*").alias("_n"))
        # Settled: no node has two links, and none is linked to a node that is linked further.
        if links.rdd.getNumPartitions() == 1 or (up.where("_n > 1").isEmpty() and links.join(up, "b", "left_semi").isEmpty()):
            return nodes.join(links.toDF("_node", "_up"), "_node", "left").select("_node", F.coalesce("_up", "_node").alias("_label"))
        links = links.join(up, "b", "left").select("a", F.coalesce("_up", "b").alias("b")).distinct()


def _box_gap(lo_a, hi_a, lo_b, hi_b, far: bool):
    """Per-dimension gap between two boxes: the smallest (or largest) coordinate distance."""
    if far:
        return F.greatest(hi_b - lo_a, hi_a - lo_b)
    return F.greatest(F.lit(0.0), lo_b - hi_a, lo_a - hi_b)


def _norm(parts):
    return F.sqrt(reduce(lambda a, b: a + b, [x * x for x in parts]))


#: Pairs of boxes with up to this many pairs of points are compared point by point.
FEW_PAIRS = 1 << 12
#: After so many halvings boxes are smaller than rounding errors of their coordinates.
MOST_HALVINGS = 40


def _compare_points(boxes: DataFrame, left: DataFrame, right: DataFrame, d: int, eps: float) -> DataFrame:
    """src and dst of the box pairs that hold two points within eps of each other."""
    keys = lambda p: [f"{p}k{i}" for i in range(d)]
    pairs = boxes.select("src", "dst", *keys("a"), *keys("b")).join(left, ["src", *keys("a")]).join(right, ["dst", *keys("b")])
    return pairs.where(distance([F.col(f"a{i}") for i in range(d)], [F.col(f"b{i}") for i in range(d)]) <= F.lit(eps)).select("src", "dst").distinct()


def touching_cells(pairs: DataFrame, members: DataFrame, xs: Sequence[str], side: float, eps: float) -> DataFrame:
    """The (src, dst) cell pairs with a point of each within eps of the other.

    Both cells are halved along every dimension, round by round.  Two boxes wholly within eps
    settle their cells at once; boxes farther apart are dropped; only pairs with few points are
    compared point by point.  So the work follows the number of points, however dense the cells.
    """
    d = len(xs)
    points = members.select("_cell", *xs).distinct()
    found, todo, level = [], None, 0
    while True:
        key = [F.floor(F.col(x) / side * (1 << level)).cast("long") for x in xs]
        keyed = points.select("_cell", *(k.alias(f"k{i}") for i, k in enumerate(key)), *xs)
        boxes = keyed.groupBy("_cell", *(f"k{i}" for i in range(d))).agg(
            F.count("*").alias("n"), *(f(x).alias(f"{n}{i}") for i, x in enumerate(xs) for f, n in ((F.min, "lo"), (F.max, "hi"))))
        side_of = lambda table, end, p: table.select(F.col("_cell").alias(end), *(F.col(c).alias(p + c) for c in table.columns[1:]))
        a, b = side_of(boxes, "src", "a"), side_of(boxes, "dst", "b")
        if todo is None:
            todo = pairs.join(a, "src").join(b, "dst")
        else:
            for table, end, p in ((a, "src", "a"), (b, "dst", "b")):
                parents = [F.shiftright(f"{p}k{i}", 1).alias(f"_{p}{i}") for i in range(d)]
                todo = todo.join(table.select("*", *parents), [end, *(f"_{p}{i}" for i in range(d))])
        corner = [[F.col(f"{p}{e}{i}") for p, e in (("a", "lo"), ("a", "hi"), ("b", "lo"), ("b", "hi"))] for i in range(d)]
        near, far = (_norm([_box_gap(*c, away) for c in corner]) for away in (False, True))
        todo = todo.where(near <= F.lit(eps)).withColumn("_sure", far <= F.lit(eps)).checkpoint()
        few = F.lit(level == MOST_HALVINGS) | (F.col("an") * F.col("bn") <= FEW_PAIRS)
        points_of = lambda end, p: keyed.select(F.col("_cell").alias(end), *(F.col(f"k{i}").alias(f"{p}k{i}") for i in range(d)),
                                                *(F.col(x).alias(f"{p}{i}") for i, x in enumerate(xs)))
        found.append(todo.where("_sure").select("src", "dst"))
        found.append(_compare_points(todo.where(~F.col("_sure") & few), points_of("src", "a"), points_of("dst", "b"), d, eps))
        rest = todo.where(~F.col("_sure") & ~few)
        if rest.isEmpty():
            return reduce(DataFrame.unionByName, found).distinct()
        found = [reduce(DataFrame.unionByName, found).distinct().checkpoint()]
        todo = rest.join(found[0], ["src", "dst"], "left_anti").select(
            "src", "dst", *(F.col(f"{p}k{i}").alias(f"_{p}{i}") for p in "ab" for i in range(d)))
        level += 1


def dbscan(points: DataFrame, id_col: str, dims: Sequence[str], eps: float, min_samples: int = 3,
           neighbors: DataFrame | None = None) -> DataFrame:
    """DBSCAN labels per point: id, is_core, cluster (-1 for noise).

    Core: at least `min_samples` points (itself and duplicates included) within
    distance <= eps, read off the exact `min_samples`-nearest-neighbour search (pass
    `neighbors` as (id, rank, neighbor_id, distance) to reuse one).  Core points
    sharing a sub-cell of width eps / sqrt(d) are all within eps of each other and are
    contracted to one node; two sub-cells are linked when their core boxes lie wholly
    within eps, and boxes straddling eps are halved until that settles them.  Clusters are
    connected components of the nodes, numbered 0, 1, ... by their smallest core id; a
    border point joins the adjacent cluster with the smallest number (its neighbours
    within eps are among its `min_samples` nearest).
    """
    spark = points.sparkSession
    checkpoint_dir(spark)
    d = len(dims)
    xs = [f"_p{i}" for i in range(d)]
    pts = points.select(F.col(id_col).alias("_id"), *[F.col(c).cast("double").alias(x) for c, x in zip(dims, xs)])
    if neighbors is None:
        nb = knn(pts, pts.withColumnRenamed("_id", "_nid"), xs, min_samples, "_id", "_nid")
    else:
        nb = neighbors.select(F.col(neighbors.columns[0]).alias("_id"), F.col(neighbors.columns[2]).alias("_nid"),
                              F.col("distance"))
    near = nb.where(F.col("distance") <= F.lit(float(eps))).select("_id", "_nid").checkpoint()
    core = near.groupBy("_id").agg((F.count(F.lit(1)) >= min_samples).alias("is_core"))
    node_core = pts.join(core, "_id", "left").select(
        F.col("_id").alias("_node"), *xs, F.coalesce("is_core", F.lit(False)).alias("is_core")).checkpoint()

    side = float(eps) / math.sqrt(d) * (1.0 - 1e-9)
    cores = node_core.where("is_core").select("_node", *xs, *[F.floor(F.col(x) / side).cast("long").alias(f"_s{i}")
                                                                for i, x in enumerate(xs)])
    scols = [f"_s{i}" for i in range(d)]
    cells = cores.groupBy(*scols).agg(
        F.min("_node").alias("_cell"),
        *[F.min(x).alias(f"_lo{i}") for i, x in enumerate(xs)], *[F.max(x).alias(f"_hi{i}") for i, x in enumerate(xs)]
    ).checkpoint()
    reach = int(math.floor(math.sqrt(d))) + 1
    offs = [o for o in itertools.product(range(-reach, reach + 1), repeat=d) if o > tuple([0] * d)]
    a = cells.select(*[F.col(c).alias(f"a{c}") for c in cells.columns])
    shifted = a.withColumn("_o", F.explode(F.array(*[F.array(*[F.lit(v) for v in o]) for o in offs])))
    for i in range(d):
        shifted = shifted.withColumn(f"_t{i}", F.col(f"a_s{i}") + F.col("_o")[i])
    b = cells.select(*[F.col(c).alias(f"b{c}") for c in cells.columns])
    pairs = shifted.join(b, [shifted[f"_t{i}"] == b[f"b_s{i}"] for i in range(d)])
    lo = lambda p, i: F.col(f"{p}_lo{i}")
    hi = lambda p, i: F.col(f"{p}_hi{i}")
    far = _norm([_box_gap(lo("a", i), hi("a", i), lo("b", i), hi("b", i), True) for i in range(d)])
    near_gap = _norm([_box_gap(lo("a", i), hi("a", i), lo("b", i), hi("b", i), False) for i in range(d)])
    pairs = pairs.select(F.col("a_cell").alias("src"), F.col("b_cell").alias("dst"),
                         *[F.col(c) for c in pairs.columns if c[:4] in ("a_lo", "a_hi", "b_lo", "b_hi")],
                         far.alias("_far"), near_gap.alias("_near")).where(F.col("_near") <= F.lit(float(eps)))
    pairs = pairs.checkpoint()
    sure = pairs.where(F.col("_far") <= F.lit(float(eps))).select("src", "dst")
    member = cores.join(cells.select(*scols, "_cell"), scols).select("_cell", "_node", *xs).checkpoint()
    unsure = pairs.where(F.col("_far") > F.lit(float(eps))).select("src", "dst")
    links = sure.unionByName(touching_cells(unsure, member, xs, side, float(eps)))
    edges = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    comp = connected_components(cells.select(F.col("_cell").alias("_node")), edges)
    labels = comp.select("_label").distinct().withColumn("_g", F.lit(0))
    bucket = text_bucket("_label") if dict(labels.dtypes)["_label"] == "string" else log_bucket(F.col("_label"))
    numbers = sequence_number(labels.withColumn("_lb", bucket), ["_g"], "_lb", [F.col("_label")], out="_n").select(
        "_label", (F.col("_n") - 1).cast("long").alias("cluster"))
    cell_cluster = comp.join(numbers, "_label").select(F.col("_node").alias("_cell"), "cluster")
    core_cluster = member.join(cell_cluster, "_cell").select("_node", "cluster").checkpoint()
    border = (near.select(F.col("_id").alias("_node"), F.col("_nid").alias("_nb"))
              .join(core_cluster.withColumnRenamed("_node", "_nb"), "_nb")
              .groupBy("_node").agg(F.min("cluster").alias("_bc")))
    node_lab = (node_core.select("_node", "is_core").join(core_cluster, "_node", "left").join(border, "_node", "left")
                .select("_node", "is_core",
                        F.when(F.col("is_core"), F.col("cluster")).otherwise(F.coalesce("_bc", F.lit(-1)))
                        .cast("long").alias("cluster")))
    return node_lab.select(F.col("_node").alias(id_col), "is_core", "cluster")
