"""Input tables and the line sets every order job starts from.

Three line sets are shared by the order jobs:

* spend lines - order lines (exact repeats once) whose order and customer exist;
* risk lines - spend lines whose product exists (its category may be unknown);
* history lines - risk lines whose product category exists in `categories`.

Partitioning: the order lines (the largest table) are hash-partitioned once on
order_id; de-duplication of (order_id, line_no) and the join to the order headers
both reuse that partitioning, so the big table crosses the network once.  The
customer join happens on the much smaller header table, where AQE's skew-join
handling splits the few very busy customers.  `products` and `categories` have a
fixed size (2,000 and 8 rows) and are broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.columns import discount_amount, gross_amount, net_amount
from orderlens.session import bound_task_size, checkpoint_dir, ensure_utc
from orderlens.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of `data_dir`, read as Parquet with its declared schema."""
    ensure_utc(spark)
    bound_task_size(spark)
    checkpoint_dir(spark)  # most jobs checkpoint, whichever runs first in a session
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass
class OrderTables:
    """The five order tables of one data folder."""

    customers: DataFrame
    order_headers: DataFrame
    order_details: DataFrame
    products: DataFrame
    categories: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "OrderTables":
        return cls(*(read_table(spark, data_dir, n) for n in
                     ("customers", "order_headers", "order_details", "products", "categories")))


HEADER_COLUMNS = ("order_id", "customer_id", "order_date")
DETAIL_COLUMNS = ("order_id", "line_no", "product_id", "unit_price", "quantity", "discount")


def unique_headers(t: OrderTables, columns=HEADER_COLUMNS) -> DataFrame:
    """Order headers with exact repeated rows once, projected to `columns`.

    Copies are whole-row identical, so a distinct over the projected columns (a plain
    hash aggregate on the map and reduce sides) keeps exactly one row per order.
    """
    return t.order_headers.select(*columns).distinct()


def unique_details(t: OrderTables, columns=DETAIL_COLUMNS) -> DataFrame:
    """Order lines with exact repeats once, hash-partitioned on order_id.

    The repartition on order_id also satisfies the distinct (its keys include
    order_id) and the later join to the headers, so the lines are shuffled once.
    """
    return t.order_details.select(*columns).repartition("order_id").distinct()


def spend_lines(t: OrderTables) -> DataFrame:
    """Lines whose order and customer exist, with customer_id, company_name, order_date.

    Adds `net` (price x quantity x (1 - discount)), `gross` (price x quantity, exact
    decimal) and `discount_amount`.
    """
    customers = t.customers.select("customer_id", "company_name")
    headers = unique_headers(t).join(customers, "customer_id")
    lines = unique_details(t)
    return (lines.join(headers, "order_id")
            .withColumn("net", net_amount())
            .withColumn("gross", gross_amount())
            .withColumn("discount_amount", discount_amount()))


def gross_lines(t: OrderTables) -> DataFrame:
    """Spend lines with customer_id and `gross` alone: spend totals read and shuffle nothing else."""
    headers = unique_headers(t, ("order_id", "customer_id")).join(t.customers.select("customer_id"), "customer_id")
    lines = unique_details(t, ("order_id", "line_no", "unit_price", "quantity"))
    return lines.join(headers, "order_id").select("customer_id", gross_amount().alias("gross"))


def risk_lines(t: OrderTables) -> DataFrame:
    """Spend lines whose product exists; category_id may be null or unknown."""
    products = F.broadcast(t.products.select("product_id", "category_id"))
    return spend_lines(t).join(products, "product_id")


def history_lines(t: OrderTables) -> DataFrame:
    """Risk lines whose category exists, with category_name."""
    cats = F.broadcast(t.categories.select("category_id", "category_name"))
    return risk_lines(t).join(cats, "category_id")
