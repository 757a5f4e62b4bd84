"""Forecasts of what customers will buy, learned as of a past date and judged by what came after it."""

from __future__ import annotations

import calendar
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.columns import is_test, split_hash
from orderlens.operators import metrics as M
from orderlens.operators import orders as O
from orderlens.operators.network import own_score_fn, load_network, params_table, train_networks
from orderlens.operators.ranking import split_roles
from orderlens.operators.snapshots import features_as_of
from orderlens.operators.windows import with_gaps
from orderlens.plans.networks import (CATEGORY_EPOCHS, CATEGORY_FEATURES, CATEGORY_PATIENCE, CATEGORY_SPEC, MAX_LABELLED, _hash_bucket,
                                      _load_scaler, _save_scaler)
from orderlens.session import artifact_dir
from orderlens.sources.tables import OrderTables, history_lines


def months_before(day: date, months: int) -> date:
    """The same day some months earlier; a missing day becomes the month's last."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def purchase_snapshots(t: OrderTables, dates: list[date]) -> DataFrame:
    """The category features of every customer and category as known on each of the dates."""
    dated = history_lines(t).where("order_date is not null")
    lines = with_gaps(dated, ["customer_id", "category_id", "order_id", "line_no", "order_date", "net"])
    return features_as_of(lines, dates, O.category_ids(t.categories))


def _forecast_reports(test: DataFrame, learned: DataFrame, path: str) -> None:
    """One JSON report per category: rows, accuracy, area under the ROC curve and squared error beside the training share's."""
    share = learned.groupBy("category_id").agg(F.avg("bought").alias("training_share"))
    error = test.join(F.broadcast(share), "category_id").groupBy("category_id").agg(
        F.count("*").alias("test_rows"), F.sum("y").alias("buyers"), F.first("training_share").alias("training_share"),
        F.avg(F.pow(F.col("p") - F.col("y"), F.lit(2))).alias("squared_error"),
        F.avg(F.pow(F.col("training_share") - F.col("y"), F.lit(2))).alias("squared_error_of_share"))
    (error.join(M.accuracy(test, ["category_id"]).select("category_id", "accuracy"), "category_id")
     .join(M.roc_auc(test, ["category_id"]), "category_id", "left").write.partitionBy("category_id").json(path))


def category_purchase_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None, epochs: int = CATEGORY_EPOCHS) -> DataFrame:
    """The probability that each customer buys from each category within six months, new categories included.

    One network per category learns from what customers bought in the last six months, with
    features as known before them.  Rows as of that date hold the forecasts for held-out customers
    beside what came; rows as of the latest order date are the forecast proper, for all customers.
    Saves the networks with their scalers and a test report per category, and scores with what was
    saved.
    """
    target = out_dir or artifact_dir(spark, "category_purchase_forecast")
    schema = "as_of date, customer_id string, category_id int, is_new boolean, bought int, probability double"
    t = OrderTables.load(spark, data_dir)
    latest, ids = O.latest_date(t.order_headers), O.category_ids(t.categories)
    if latest is None or not ids:
        return spark.createDataFrame([], schema)
    cutoff = months_before(latest, 6)
    key = F.concat_ws(":", "customer_id", F.col("category_id").cast("string"))
    rows = purchase_snapshots(t, [cutoff, latest]).select(
        "as_of", "customer_id", "category_id", (F.col("lines_before") == 0).alias("is_new"),
        F.when(F.col("as_of") == F.lit(cutoff), (F.col("lines_after") > 0).cast("int")).alias("bought"),
        F.array(*(F.col(c).cast("double") for c in CATEGORY_FEATURES)).alias("x"), split_hash("customer_id").alias("_h")).checkpoint()

    past = split_roles(rows.where(F.col("as_of") == F.lit(cutoff)), F.col("customer_id"), [F.col("_h"), F.col("customer_id")],
                       _hash_bucket(F.col("_h")), is_test("customer_id"), group_cols=["category_id"])
    # Each row teaches only its own category's network.
    labelled = past.where("role < 2").select(
        "x", F.array(*[F.col("bought").cast("double")] * len(ids)).alias("y"), F.array(*[F.lit(1.0)] * len(ids)).alias("w"),
        F.array(*(F.when(F.col("category_id") == c, F.col("role")).otherwise(-1) for c in ids)).alias("role"),
        F.xxhash64(key).alias("_part"), split_hash(key).alias("_key"))
    fit = train_networks(labelled, CATEGORY_SPEC, len(CATEGORY_FEATURES), len(ids), epochs, patience=CATEGORY_PATIENCE,
                         max_rows=MAX_LABELLED * len(ids), training_losses=False)
    reduce(DataFrame.unionByName, (params_table(spark, p, model=c) for c, p in zip(ids, fit.params))).write.partitionBy("model").parquet(f"{target}/models")
    for c, scaler in zip(ids, fit.scalers):
        _save_scaler(spark, scaler, CATEGORY_FEATURES, f"{target}/scalers/category={c}")

    saved = spark.read.parquet(f"{target}/models")
    networks = {c: load_network(saved.where(F.col("model") == c), CATEGORY_SPEC, len(CATEGORY_FEATURES)) for c in ids}
    scalers = {c: _load_scaler(spark, CATEGORY_FEATURES, f"{target}/scalers/category={c}") for c in ids}
    asked = rows.where((F.col("as_of") == F.lit(latest)) | is_test("customer_id"))
    keep = ["as_of", "customer_id", "category_id", "is_new", "bought"]
    scored = asked.mapInPandas(own_score_fn(CATEGORY_SPEC, networks, scalers, "category_id", keep), schema).checkpoint()
    test = scored.where(F.col("as_of") == F.lit(cutoff)).select(
        "category_id", F.col("bought").alias("y"), F.col("probability").alias("p"), (F.col("probability") >= 0.5).cast("int").alias("pred"))
    _forecast_reports(test, past.where("role < 2"), f"{target}/reports")
    return scored
