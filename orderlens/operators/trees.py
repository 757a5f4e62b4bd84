"""Decision-tree helpers: the fitted tree as rules and as a Spark column expression.

A fitted MLlib tree lives on the driver (its size is bounded by its depth).  Walking
it once gives every leaf's rule text, predicted class and a CASE expression that
routes rows to leaves inside whole-stage code generation, so leaf profiles are plain
aggregates over the scored table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass
class Leaf:
    leaf_id: int
    rule: str
    prediction: float
    condition: Column


def _fmt(x: float) -> str:
    return repr(float(x))


def tree_leaves(model, features: Sequence[str]) -> list[Leaf]:
    """Leaves of a fitted MLlib decision tree in pre-order, with their root-to-leaf rules."""
    leaves: list[Leaf] = []

    def walk(node, conds, texts):
        if node.getClass().getSimpleName() == "LeafNode":
            cond = F.lit(True)
            for c in conds:
                cond = cond & c
            leaves.append(Leaf(len(leaves), " AND ".join(texts) if texts else "TRUE", float(node.prediction()), cond))
            return
        split = node.split()
        f = features[split.featureIndex()]
        col = F.col(f).cast("double")
        if split.getClass().getSimpleName() == "ContinuousSplit":
            t = split.threshold()
            walk(node.leftChild(), conds + [col <= F.lit(t)], texts + [f"{f} <= {_fmt(t)}"])
            walk(node.rightChild(), conds + [col > F.lit(t)], texts + [f"{f} > {_fmt(t)}"])
        else:
            left = [float(v) for v in split.leftCategories()]
            walk(node.leftChild(), conds + [col.isin(left)], texts + [f"{f} IN {left}"])
            walk(node.rightChild(), conds + [~col.isin(left)], texts + [f"{f} NOT IN {left}"])

    walk(model._java_obj.rootNode(), [], [])
    return leaves


def leaf_expression(leaves: list[Leaf]) -> Column:
    """Leaf id of a row as one CASE expression (rules are disjoint and cover every row)."""
    expr = None
    for leaf in leaves:
        expr = F.when(leaf.condition, F.lit(leaf.leaf_id)) if expr is None else expr.when(leaf.condition, F.lit(leaf.leaf_id))
    return expr
