"""Results do not depend on how the input is split into files and partitions."""

import os

import pytest
from pyspark.sql import functions as F

from orderlens import session
from orderlens.plans import applicants, orders
from orderlens.sources.tables import OrderTables, read_table, spend_lines
from tests.conftest import sf_dir
from tests.oracle import _sort_key, rows_of_spark

TABLES = ["customers", "order_headers", "order_details", "products", "categories", "candidates"]


@pytest.fixture(scope="module")
def reshuffled(spark, scratch_dir):
    """The sf0.01 tables rewritten as many small files in a random row order."""
    out = os.path.join(scratch_dir, "reshuffled")
    for t in TABLES:
        df = spark.read.parquet(f"{sf_dir('sf0.01')}/{t}.parquet")
        (df.orderBy(F.rand(7)).repartition(7).write.option("maxRecordsPerFile", 997)
         .parquet(os.path.join(out, f"{t}.parquet")))
    return out


@pytest.mark.parametrize("fn", [orders.customer_features, orders.rolling_std, orders.lag_features,
                                orders.group_percentiles, orders.line_quantiles, orders.latest_per_customer,
                                applicants.stratified_split, applicants.roc_auc],
                         ids=lambda f: f.__name__)
def test_same_result_after_reshuffle(spark, reshuffled, fn):
    a = sorted(rows_of_spark(fn(spark, sf_dir("sf0.01"))), key=_sort_key)
    b = sorted(rows_of_spark(fn(spark, reshuffled)), key=_sort_key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= 1e-9 * max(1.0, abs(u))
            else:
                assert u == v


def test_tasks_grow_in_number_not_in_size(spark, monkeypatch):
    """Order lines are joined in as many tasks as they fill, however few partitions shuffles have by default."""
    monkeypatch.setattr(session, "PIECE_BYTES", 1 << 16)
    own = spark.newSession()
    own.conf.set("spark.sql.shuffle.partitions", "2")
    own.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
    lines = spend_lines(OrderTables.load(own, sf_dir("sf0.01"))).checkpoint()
    assert lines.rdd.getNumPartitions() > 4


def test_tasks_read_bounded_pieces_of_files(spark, monkeypatch):
    monkeypatch.setattr(session, "INPUT_BYTES", 1 << 16)
    details = read_table(spark.newSession(), sf_dir("sf0.01"), "order_details")
    assert details.rdd.getNumPartitions() > 4


def test_roles_and_keys_by_place(spark):
    """Roles and places agree with a plain sort, group by group."""
    from orderlens.operators.ranking import ordered_keys, split_roles

    rows = [(i % 2, i * 7919 % 1009) for i in range(1000)] + [(2, 5)]
    df = spark.createDataFrame(rows, "g int, k long")
    got = {tuple(r)[:2]: r["role"] for r in split_roles(df, F.col("k"), [F.col("k")], F.floor(F.col("k") / 100), F.col("k") % 5 == 0, ["g"]).collect()}
    for g in range(3):
        own = sorted(k for h, k in rows if h == g and k % 5)
        want = {k: int(i >= int(len(own) * 0.8 + 1e-9)) for i, k in enumerate(own)} | {k: 2 for h, k in rows if h == g and not k % 5}
        assert {k: r for (h, k), r in got.items() if h == g} == want
    keys = ordered_keys(df, ["k"], F.floor(F.col("k") / 100), [(F.col("g") == g, lambda n: n // 2) for g in range(3)])
    for g, found in enumerate(keys):
        own = sorted(k for h, k in rows if h == g)
        assert found is None if len(own) < 2 else found["k"] == own[len(own) // 2 - 1]
