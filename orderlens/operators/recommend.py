"""Product recommendations from what customers with the same purchases buy."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import ship_package


def _shared_buyers(baskets: DataFrame, size: int) -> DataFrame:
    """One row per product bought (a, by number): the customers who also bought each product, as one block of 32-bit counts."""
    def count(batches):
        total = np.zeros((size, size), "i4")
        for pdf in batches:
            for at in range(0, len(pdf), 1024):
                own = _purchases(pdf["bought"].iloc[at:at + 1024], size)
                total += (own.T @ own).astype("i4")
        for at in range(0, size, 256):
            rows = at + np.flatnonzero(total[at:at + 256].any(axis=1))
            yield pd.DataFrame({"a": rows, "buyers": [total[i].tobytes() for i in rows]})

    def add(pdf):
        total = np.zeros(size, "i4")
        for own in pdf["buyers"]:
            total += np.frombuffer(own, "i4")
        return pd.DataFrame({"a": pdf["a"].iloc[:1], "buyers": [total.tobytes()]})

    return baskets.mapInPandas(count, "a int, buyers binary").groupBy("a").applyInPandas(add, "a int, buyers binary")


def _purchases(lists: pd.Series, size: int) -> np.ndarray:
    """One row per customer with 1 for each product bought."""
    out = np.zeros((len(lists), size))
    for row, own in zip(out, lists):
        row[own] = 1
    return out


def recommend(purchases: DataFrame, products: DataFrame, top: int = 10, dense_limit: int = 4096) -> DataFrame:
    """Up to `top` products on offer that each customer never bought, by summed similarity to what they bought.

    `purchases` holds distinct (customer_id, product_id), `products` each product_id once with `discontinued`.
    Two products are as similar as their shared buyers over the root of both buyer counts' product.
    Work grows with the customers: each partition counts shared buyers as a matrix product, and
    scores its customers against these counts, which are broadcast for catalogues of up to
    `dense_limit` products (64 MB).  Larger catalogues join purchases with similar products instead.
    """
    spark = purchases.sparkSession
    ship_package(spark)
    if products.count() > dense_limit:
        return _recommend_by_joins(purchases, products, top)
    catalogue = sorted(map(tuple, products.select("product_id", "discontinued").collect()))
    ids, size = np.array([p for p, _ in catalogue], "int64"), len(catalogue)
    numbers = spark.createDataFrame([(int(p), i) for i, p in enumerate(ids)], "product_id long, number int")
    baskets = purchases.join(F.broadcast(numbers), "product_id").groupBy("customer_id").agg(F.collect_list("number").alias("bought")).checkpoint()
    shared = np.zeros((size, size), "i4")
    for row in _shared_buyers(baskets, size).toLocalIterator():
        shared[row["a"]] = np.frombuffer(row["buyers"], "i4")
    shared = spark.sparkContext.broadcast(shared)
    offered = np.array([d == 0 for _, d in catalogue], bool)

    def score(batches):
        root = np.sqrt(np.maximum(np.diag(shared.value), 1))
        similar = shared.value / np.outer(root, root)
        for pdf in batches:
            for at in range(0, len(pdf), 1024):
                part = pdf.iloc[at:at + 1024]
                own = _purchases(part["bought"], size)
                scores = np.where((own == 0) & offered, np.round(own @ similar, 6), 0)
                best = np.argsort(-scores, axis=1, kind="stable")[:, :top]
                value = np.take_along_axis(scores, best, 1)
                row, position = np.nonzero(value > 0)
                yield pd.DataFrame({"customer_id": part["customer_id"].to_numpy()[row], "position": position + 1,
                                    "product_id": ids[best[row, position]], "score": value[row, position]})

    return baskets.mapInPandas(score, "customer_id string, position int, product_id long, score double")


def _recommend_by_joins(purchases: DataFrame, products: DataFrame, top: int) -> DataFrame:
    bought = purchases.checkpoint()
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("n"))
    one, other = (buyers.select(F.col("product_id").alias(k), F.col("n").alias(f"n_{k}")) for k in "ab")
    similar = (bought.withColumnRenamed("product_id", "a").join(bought.withColumnRenamed("product_id", "b"), "customer_id")
               .where("a <> b").groupBy("a", "b").agg(F.count("*").alias("n")).join(one, "a").join(other, "b")
               .select("a", "b", (F.col("n") / F.sqrt(F.col("n_a").cast("double") * F.col("n_b"))).alias("similarity")))
    scores = (bought.withColumnRenamed("product_id", "a").join(similar, "a").groupBy("customer_id", F.col("b").alias("product_id"))
              .agg(F.round(F.sum("similarity"), 6).alias("score")).where("score > 0")
              .join(products.where("discontinued = 0").select("product_id"), "product_id").join(bought, ["customer_id", "product_id"], "left_anti"))
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id"))
    return scores.withColumn("position", place).where(F.col("position") <= top).select("customer_id", "position", "product_id", "score")
