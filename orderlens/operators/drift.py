"""How far the values that a service receives have moved from those its model learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.ranking import log_bucket, running_totals


def feature_drift(sent: DataFrame, training: DataFrame) -> DataFrame:
    """Per endpoint, month and feature: means, and the largest gap between the two cumulative shares.

    `sent` has endpoint, month, feature, value; `training` the same without month.  Between two
    sent values only the training share moves, so the largest gap lies at a sent value or just
    below one: training values are never repeated for every month.  Both sides shrink to
    counts per distinct value first.
    """
    own = sent.groupBy("endpoint", "month", "feature", "value").agg(F.count(F.lit(1)).alias("n"))
    own = running_totals(own.withColumn("bucket", log_bucket("value")), ["endpoint", "month", "feature"], "bucket", [F.col("value")],
                         {"upto": F.col("n"), "amount": F.col("n") * F.col("value")}, group_totals=True)
    known = (training.select("endpoint", "feature", "value", F.lit(1).alias("one"))
             .unionByName(sent.select("endpoint", "feature", "value", F.lit(0).alias("one")))
             .groupBy("endpoint", "feature", "value").agg(F.sum("one").alias("m")))
    known = running_totals(known.withColumn("bucket", log_bucket("value")), ["endpoint", "feature"], "bucket", [F.col("value")],
                           {"known": F.col("m"), "known_amount": F.col("m") * F.col("value")}, group_totals=True).drop("bucket")
    rows = F.nullif("known_total", F.lit(0))
    at = F.abs(F.col("upto") / F.col("upto_total") - F.col("known") / rows)
    below = F.abs((F.col("upto") - F.col("n")) / F.col("upto_total") - (F.col("known") - F.col("m")) / rows)
    return (own.join(known, ["endpoint", "feature", "value"]).groupBy("endpoint", "month", "feature")
            .agg(F.max("upto_total").alias("requests"), F.max(F.col("amount_total") / F.col("upto_total")).alias("request_mean"),
                 F.max(F.col("known_amount_total") / rows).alias("training_mean"), F.max(F.greatest(at, below)).alias("drift")))
