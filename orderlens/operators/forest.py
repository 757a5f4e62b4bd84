"""Regression forests without a depth limit.

A shallow forest, fitted over the whole cluster, cuts each tree's rows into parts that fit a
task; every part then grows its own subtree there, all nodes of a level at once.  Tables small
enough for one task need no upper levels.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import checkpoint_dir, ship_package

#: Rows of one tree that a task can grow a subtree from.
ROWS_PER_TASK = 1 << 18
SUBTREE = "tree int, part int, feature array<int>, cut array<double>, left array<int>, value array<double>"


def grow_tree(X: np.ndarray, y: np.ndarray, w: np.ndarray) -> dict[str, np.ndarray]:
    """Least-squares tree of rows with weights w, split until its leaves are pure.

    Node i sends rows with X[:, feature[i]] <= cut[i] to left[i], others to left[i] + 1; leaves have
    feature -1.  Values are weighted means.
    """
    X, y, w = X[w > 0], y[w > 0], w[w > 0].astype(float)
    centre, lo, hi = y.mean(), y.min(), y.max()
    y = y - centre
    orders = [np.argsort(x, kind="stable") for x in X.T]
    feature, cut, left, value = [], [], [], []
    at, nodes = np.zeros(len(y), np.int64), 1  # each row's node within the level; -1 in a finished leaf
    while nodes:
        own = at >= 0
        total, weight = (np.bincount(at[own], v[own], nodes) for v in (w * y, w))
        best, by, where = total ** 2 / weight * (1 + 1e-12) + 1e-9, np.full(nodes, -1), np.zeros(nodes)
        for j, order in enumerate(orders):
            o = order[at[order] >= 0]
            o = o[np.argsort(at[o], kind="stable")]
            node, x = at[o], X[o, j]
            starts = np.searchsorted(node, np.arange(nodes))
            wl, sl = np.cumsum(w[o]), np.cumsum((w * y)[o])
            wl, sl = (c - np.concatenate([[0.0], c])[starts][node] for c in (wl, sl))
            ends = np.flatnonzero((node[1:] == node[:-1]) & (x[1:] > x[:-1]))
            if not len(ends):
                continue
            n = node[ends]
            gain = sl[ends] ** 2 / wl[ends] + (total[n] - sl[ends]) ** 2 / (weight[n] - wl[ends])
            first = np.flatnonzero(np.r_[True, n[1:] != n[:-1]])
            top = np.repeat(np.maximum.reduceat(gain, first), np.diff(np.r_[first, len(n)]))
            hit = np.flatnonzero(gain == top)
            hit = hit[np.r_[True, n[hit][1:] != n[hit][:-1]]]
            hit = hit[gain[hit] > best[n[hit]]]
            below, above = x[ends[hit]], x[ends[hit] + 1]
            middle = below + (above - below) / 2
            best[n[hit]], by[n[hit]], where[n[hit]] = gain[hit], j, np.where(middle < above, middle, below)
        split = by >= 0
        child = np.cumsum(split) * 2 - 2
        behind = sum(map(len, feature)) + nodes
        feature.append(by)
        cut.append(where)
        left.append(np.where(split, behind + child, -1))
        value.append(np.clip(total / weight + centre, lo, hi))
        going = own & split[np.maximum(at, 0)]
        rows, node = np.flatnonzero(going), at[going]
        at = np.full(len(y), -1)
        at[rows] = child[node] + (X[rows, by[node]] > where[node])
        nodes = 2 * int(split.sum())
    return {n: np.concatenate(v) for n, v in (("feature", feature), ("cut", cut), ("left", left), ("value", value))}


def tree_values(tree, X: np.ndarray) -> np.ndarray:
    """The value of the leaf that each row falls into."""
    feature, cut, left, value = (np.asarray(tree[c]) for c in ("feature", "cut", "left", "value"))
    at = np.zeros(len(X), np.int64)
    rows = np.flatnonzero(feature[at] >= 0)
    while len(rows):
        node = at[rows]
        at[rows] = left[node] + (X[rows, feature[node]] > cut[node])
        rows = rows[feature[at[rows]] >= 0]
    return value[at]


@dataclass
class Forest:
    """The shallow upper forest, if any, and the subtree of each of its leaves."""

    upper: RandomForestRegressionModel | None
    subtrees: DataFrame
    features: Sequence[str]
    trees: int

    def save(self, path: str) -> None:
        self.subtrees.write.mode("overwrite").parquet(f"{path}/subtrees")
        if self.upper:
            self.upper.write().overwrite().save(f"{path}/upper")

    def predict(self, rows: DataFrame, key: str) -> DataFrame:
        """key and the mean over all trees as `predicted`."""
        names = list(self.features)

        def descend(_, own: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
            found = [tree_values(t, own[names].to_numpy(float)) for t in trees.to_dict("records")]
            return pd.DataFrame({key: own[key], "p": found[0]} if found else {key: own[key][:0], "p": []})

        dealt = _dealt(rows.select(key, *names), self.upper, names, self.trees)
        kind = rows.schema[key].dataType.simpleString()
        each = dealt.groupBy("tree", "part").cogroup(self.subtrees.groupBy("tree", "part")).applyInPandas(descend, f"`{key}` {kind}, p double")
        return each.groupBy(key).agg(F.avg("p").alias("predicted"))


def _dealt(rows: DataFrame, upper, features: Sequence[str], trees: int) -> DataFrame:
    """Every row once per tree, with the part of that tree it belongs to."""
    if upper is None:
        return rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"), F.lit(0).alias("part"))
    placed = upper.transform(VectorAssembler(inputCols=list(features), outputCol="_x").transform(rows))
    return placed.select(*rows.columns, F.posexplode(vector_to_array("_leaf")).alias("tree", "part")).withColumn("part", F.col("part").cast("int"))


def fit_forest(rows: DataFrame, features: Sequence[str], label: str, key: str, trees: int = 50, seed: int = 42,
               rows_per_task: int = ROWS_PER_TASK) -> Forest:
    """Trees on bootstrapped rows that may split on every feature; `key` orders rows, so that refits agree."""
    spark = rows.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    names, n, upper = list(features), rows.count(), None
    if n > rows_per_task:
        shallow = RandomForestRegressor(labelCol=label, featuresCol="_x", leafCol="_leaf", numTrees=trees, featureSubsetStrategy="all", seed=seed,
                                        maxBins=256, maxDepth=min(20, (n // rows_per_task).bit_length() + 1))
        upper = shallow.fit(VectorAssembler(inputCols=names, outputCol="_x").transform(rows))

    def grow(at, own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values(key)
        w = np.random.default_rng([seed, *map(int, at)]).poisson(1.0, len(own))
        tree = grow_tree(own[names].to_numpy(float), own[label].to_numpy(float), w if w.any() else w + 1)
        return pd.DataFrame([{"tree": at[0], "part": at[1], **tree}])

    grown = _dealt(rows.select(key, label, *names), upper, names, trees).groupBy("tree", "part").applyInPandas(grow, SUBTREE)
    return Forest(upper, grown.checkpoint(), names, trees)
