"""Customer segmentation jobs: neighbours in scaled spend space, the density radius,
DBSCAN clusters and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import density as D
from orderlens.operators import orders as O
from orderlens.operators.neighbors import knn
from orderlens.operators.prep import StandardScale
from orderlens.operators.ranking import global_position
from orderlens.session import artifact_dir
from orderlens.sources.tables import OrderTables, gross_lines

SPEND_FEATURES = ["total_orders", "total_spent", "avg_order_value"]
SCALED = [c + "_scaled" for c in SPEND_FEATURES]
MIN_SAMPLES = 3


def spend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per customer, written out once: scaling, the index and its queries all read this small table."""
    return O.customer_spend(gross_lines(OrderTables.load(spark, data_dir))).checkpoint()


def scaled_points(spend: DataFrame) -> DataFrame:
    """customer_id and the three spend features standardised (mean, population deviation)."""
    return StandardScale.fit(spend, SPEND_FEATURES).transform(spend, suffix="_scaled", keep=["customer_id"])


def _neighbors(points: DataFrame, k: int = 3) -> DataFrame:
    nb = knn(points, points.withColumnRenamed("customer_id", "neighbor_id"), SCALED, k, "customer_id", "neighbor_id")
    return nb.select("customer_id", F.col("rank").alias("neighbor_rank"), "neighbor_id", "distance")


def knn_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three nearest customers of every customer in scaled spend space, itself included."""
    return _neighbors(scaled_points(spend_totals(spark, data_dir)))


def _curve(points: DataFrame, neighbors: DataFrame | None = None) -> DataFrame:
    nb = neighbors if neighbors is not None else _neighbors(points)
    third = nb.where(F.col("neighbor_rank") == MIN_SAMPLES).select(
        "customer_id", F.col("distance").alias("k_distance"))
    return global_position(third, ["k_distance", "customer_id"], out="position").select(
        F.col("position").cast("bigint").alias("position"), "customer_id", "k_distance")


def k_distance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distance of each customer to its third-nearest point."""
    return _curve(scaled_points(spend_totals(spark, data_dir)))


def knee_eps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The density radius at the knee of the sorted third-neighbour distance curve."""
    return D.knee(_curve(scaled_points(spend_totals(spark, data_dir))))


def dbscan_clusters(spark: SparkSession, data_dir: str, eps: float = 0.5) -> DataFrame:
    """DBSCAN clusters of customers in scaled spend space (eps 0.5, min_samples 3)."""
    pts = scaled_points(spend_totals(spark, data_dir))
    return D.dbscan(pts, "customer_id", SCALED, eps, MIN_SAMPLES)


def segment(spark: SparkSession, data_dir: str) -> DataFrame:
    spend = spend_totals(spark, data_dir)
    pts = scaled_points(spend).checkpoint()
    nb = _neighbors(pts)
    eps = D.knee(_curve(pts, nb)).first()["eps"]
    if eps is None:
        labels = pts.select("customer_id", F.lit(-1).cast("long").alias("cluster"))
    else:
        labels = D.dbscan(pts, "customer_id", SCALED, eps, MIN_SAMPLES, neighbors=nb).select("customer_id", "cluster")
    return spend.join(labels, "customer_id").select("customer_id", *SPEND_FEATURES, "cluster")


def customer_segmentation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customers segmented by DBSCAN with the radius picked at the knee; outliers are -1.

    Writes the per-customer segment table and the count of noise customers, then
    returns the written table.
    """
    target = out_dir or artifact_dir(spark, "customer_segmentation")
    segment(spark, data_dir).write.mode("overwrite").parquet(f"{target}/segments")
    seg = spark.read.parquet(f"{target}/segments")
    seg.agg(F.count_if(F.col("cluster") == -1).alias("noise_customers")).write.mode("overwrite").json(
        f"{target}/noise_count")
    return seg


def density_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers the density segmentation leaves as noise, with order count and spend."""
    return segment(spark, data_dir).where(F.col("cluster") == -1).select("customer_id", "total_orders", "total_spent")


def customer_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per density segment (-1 = outliers): customer count and mean spend features.

    Describes what each segment of the knee-radius DBSCAN segmentation looks like.
    """
    seg = segment(spark, data_dir)
    return seg.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("total_orders").alias("mean_total_orders"),
        F.avg("total_spent").alias("mean_total_spent"),
        F.avg("avg_order_value").alias("mean_avg_order_value"))
