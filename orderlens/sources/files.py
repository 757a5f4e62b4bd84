"""File and database sources and sinks.

* CSV with a header row and quoted fields, read with a declared schema.
* JSON result tables (reports, metrics), optionally partitioned by a column such as
  the model name, read back with a declared schema.
* Relational databases over JDBC, read in parallel ranges of a numeric column.
* SQL text (inline or from a file) with named parameters over registered views.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.tables import OrderTables

ORDER_TABLES = ("customers", "order_headers", "order_details", "products", "categories")


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """CSV with a header row; quoted fields may hold commas, quotes and line breaks."""
    reader = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with a header row and no index column; one file per partition."""
    (df.write.mode(mode).option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_report(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """A result table as JSON lines, one folder per value of `partition_by`."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.json(path)


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).json(path)


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, num_partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """A database table or query read in `num_partitions` parallel ranges of a numeric column.

    Without a partition column the table is read by one task, which suits small
    lookup tables only.  Bounds only set the stride; rows outside them are still read.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower is None or upper is None:
        bounds = spark.read.jdbc(url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                                      f"FROM {table}) b", properties=props).first()
        lower, upper = bounds["lo"] or 0, bounds["hi"] or 0
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(lower), upperBound=int(upper) + 1,
                           numPartitions=num_partitions, properties=props)


# Numeric columns that split each order table into parallel ranges.
EXTRACT_RANGES = {"order_headers": "order_id", "order_details": "order_id", "products": "product_id",
                  "categories": "category_id", "customers": None}


def extract_order_tables(spark: SparkSession, url: str, properties: dict | None = None,
                         num_partitions: int = 8) -> OrderTables:
    """The five order tables from a live database, each read in parallel id ranges."""
    frames = {name: read_jdbc(spark, url, name, EXTRACT_RANGES[name], num_partitions=num_partitions,
                              properties=properties) for name in ORDER_TABLES}
    return OrderTables(**frames)


def register_order_views(spark: SparkSession, data_dir: str) -> None:
    """Temporary views of the five order tables, for SQL jobs."""
    t = OrderTables.load(spark, data_dir)
    for name in ORDER_TABLES:
        getattr(t, name).createOrReplaceTempView(name)


def run_sql(spark: SparkSession, text: str, params: dict | None = None) -> DataFrame:
    """SQL over the registered views with named parameters (:name) bound safely."""
    return spark.sql(text, args=params or {})


def run_sql_file(spark: SparkSession, path: str, params: dict | None = None) -> DataFrame:
    """A stored SQL statement run like `run_sql`."""
    with open(path, encoding="utf-8") as f:
        return run_sql(spark, f.read(), params)
