"""Product recommendations against reference SQL, and both ways of computing them against each other."""

import numpy as np
import pytest

from orderlens.operators.recommend import _shared_buyers, recommend
from orderlens.plans.orders import product_recommendations
from orderlens.plans.orders_sql import PRODUCT_RECOMMENDATIONS_SQL
from tests.conftest import sf_dir
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_recommendations_equal_reference_sql(spark, folder):
    d = sf_dir(folder)
    assert_same(product_recommendations(spark, d), duck(d), PRODUCT_RECOMMENDATIONS_SQL, ["customer_id", "position"])


@pytest.mark.parametrize("dense_limit", [0, 100])
def test_only_new_products_on_offer_are_recommended(spark, dense_limit):
    bought = spark.createDataFrame([("A", 1), ("A", 2), ("B", 1), ("B", 2), ("B", 3), ("B", 4), ("C", 5)], "customer_id string, product_id long")
    products = spark.createDataFrame([(1, 0), (2, 0), (3, 0), (4, 1), (5, 0)], "product_id long, discontinued int")
    got = recommend(bought, products, dense_limit=dense_limit).collect()
    assert [tuple(r) for r in got] == [("A", 1, 3, 1.414214)]


def test_shared_buyers_come_as_one_row_per_product(spark):
    baskets = spark.createDataFrame([("A", [0, 1, 2]), ("B", [0, 1]), ("C", [2])], "customer_id string, bought array<int>").repartition(2)
    got = {r["a"]: np.frombuffer(r["buyers"], "i4").tolist() for r in _shared_buyers(baskets, 4).collect()}
    assert got == {0: [2, 2, 1, 0], 1: [2, 2, 1, 0], 2: [1, 1, 2, 0]}
