"""Network jobs: reorder prediction, the house-price regression network, the
return-risk network with its history, attributions and reasons, and one propensity
network per product category."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import is_test, is_test_hash, split_hash
from orderlens.operators import metrics as M
from orderlens.operators import orders as O
from orderlens.operators.explain import shap_fn
from orderlens.operators.network import (NetSpec, Scaler, load_network, params_table, score_fn,
                                         train_networks, train_with_summed_gradients)
from orderlens.operators.prep import StandardScale
from orderlens.operators.ranking import ordered_keys, split_roles, text_bucket
from orderlens.plans.orders import _matrix
from orderlens.session import artifact_dir
from orderlens.sources.tables import OrderTables, gross_lines, read_table, risk_lines

_FITS: dict = {}

#: The most labelled rows, chosen by hash, that a classifier learns from.
MAX_LABELLED = 1 << 16


def _cache_key(spark, data_dir, name):
    """Names the fit by its session and by the names, sizes and times of the order tables' files."""
    files = []
    for t in ("order_headers", "order_details", "products", "categories", "customers"):
        own = spark.read.parquet(f"{data_dir}/{t}.parquet").select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        files.append(own.agg(F.bit_xor(F.xxhash64(*own.columns))).first()[0])
    return (spark.sparkContext.applicationId, name, *files)


def _save_scaler(spark, scaler: Scaler, names, path):
    spark.createDataFrame([(n, float(f), float(m), float(s)) for n, f, m, s in
                           zip(names, scaler.fill, scaler.mean, scaler.scale)],
                          "feature string, fill double, mean double, scale double").write.mode("overwrite").parquet(path)


def _load_scaler(spark, names, path) -> Scaler:
    own = {r["feature"]: r for r in spark.read.parquet(path).collect()}
    return Scaler(*(np.array([own[n][c] for n in names]) for c in ("fill", "mean", "scale")))


def _hash_bucket(h):
    return F.shiftright(h, 50)


# ---------------------------------------------------------------- reorder prediction

REORDER_FEATURES = ["total_orders", "total_spent", "avg_order_value"]
REORDER_SPEC = NetSpec(hidden=[8, 4], output="sigmoid", loss="mse", lr=0.01)


def reorder_prediction(spark: SparkSession, data_dir: str, out_dir: str | None = None, epochs: int = 50,
                       sync_every: int = 5) -> DataFrame:
    """Small reorder network on customer spend; scores held-out customers.

    Hash split on customer_id (test share 0.2); scaler fitted on training rows; the
    last 20% of training rows in customer_id order validate; classes weighted
    n / (2 x class count); dense 8-4 ReLU, sigmoid, Adam, squared error, 50 epochs.
    Saves weights and scaler and writes the test classification report.
    """
    target = out_dir or artifact_dir(spark, "reorder_prediction")
    t = OrderTables.load(spark, data_dir)
    ds = O.reorder_dataset(O.customer_spend(gross_lines(t)), O.recent_order_label(t.customers, t.order_headers))
    roles = split_roles(ds, F.col("customer_id"), [F.col("customer_id")], text_bucket("customer_id"),
                        is_test(F.col("customer_id")))
    roles = roles.checkpoint()
    counts = {r["will_order_again"]: r["count"] for r in
              roles.where(F.col("role") == 0).groupBy("will_order_again").count().collect()}
    n = sum(counts.values())
    weight = F.lit(1.0)
    for cls, cnt in counts.items():
        weight = F.when(F.col("will_order_again") == cls, F.lit(n / (len(counts) * cnt))).otherwise(weight)
    h = split_hash(F.col("customer_id"))
    rows = roles.select(
        "customer_id", "will_order_again", "role",
        F.array(*[F.col(c).cast("double") for c in REORDER_FEATURES]).alias("x"),
        F.array(F.col("will_order_again").cast("double")).alias("y"),
        F.array(F.col("role")).alias("_r"), F.array(weight).alias("w"),
        F.xxhash64("customer_id").alias("_part"), h.alias("_key"))
    fit = train_networks(rows.withColumnRenamed("role", "_role").withColumnRenamed("_r", "role"), REORDER_SPEC,
                         len(REORDER_FEATURES), 1, epochs, sync_every=sync_every, max_rows=MAX_LABELLED)
    params_table(spark, fit.params[0]).write.mode("overwrite").parquet(f"{target}/model")
    _save_scaler(spark, fit.scalers[0], REORDER_FEATURES, f"{target}/scaler")
    test = rows.where(F.col("role") == 2).select("customer_id", "will_order_again", "x")
    scored = test.mapInPandas(score_fn(REORDER_SPEC, fit.params, fit.scalers, 3, ["customer_id", "will_order_again"]),
                              "customer_id string, will_order_again int, p array<double>")
    # The network saw both classes at equal weight; their real shares turn its output back into a probability.
    yes, no = (F.col("p")[0] * counts.get(1, 0)), (1 - F.col("p")[0]) * counts.get(0, 0)
    probability = yes / (yes + no) if len(counts) == 2 else F.col("p")[0]
    out = scored.select("customer_id", "will_order_again", probability.alias("probability"),
                        (probability > 0.5).cast("int").alias("predicted"))
    out.write.mode("overwrite").parquet(f"{target}/predictions")
    res = spark.read.parquet(f"{target}/predictions")
    sc = res.select(F.lit(0).alias("_g"), F.col("will_order_again").alias("y"), F.col("probability").alias("p"),
                    F.col("predicted").alias("pred"))
    M.classification_report(sc, ["_g"]).drop("_g").write.mode("overwrite").json(f"{target}/classification_report")
    return res


# ---------------------------------------------------------------- house price network

HOUSE_FEATURES = ["area", "rooms", "building_age", "location_score"]
HOUSE_SPEC = NetSpec(hidden=[10], output="linear", loss="mse", lr=0.03)


def house_price_network(spark: SparkSession, data_dir: str, out_dir: str | None = None, epochs: int = 500) -> DataFrame:
    """One-hidden-layer (10 ReLU) regression network with scaled inputs and target.

    Predictions are mapped back to price units.  Learns from all rows: every Adam step
    follows the gradient of all of them.  Saves the weights with both scalers.
    """
    target = out_dir or artifact_dir(spark, "house_price_network")
    h = read_table(spark, data_dir, "house_sales").withColumn("_test", is_test(F.col("sale_id")))
    train = h.where(~F.col("_test"))
    ysc = StandardScale.fit(train, ["price"])
    ym, ys = ysc.mean["price"], ysc.scale["price"]
    rows = h.select("sale_id", "price", "_test", F.array(*[F.col(c).cast("double") for c in HOUSE_FEATURES]).alias("x"),
                    ((F.col("price") - F.lit(ym)) / F.lit(ys)).alias("y"), F.xxhash64("sale_id").alias("_part"),
                    split_hash(F.col("sale_id")).alias("_key"))
    xsc = StandardScale.fit(train, HOUSE_FEATURES)
    mean, scale = (np.array([own[c] for c in HOUSE_FEATURES]) for own in (xsc.mean, xsc.scale))
    scaler = Scaler(mean, mean, scale)
    params = train_with_summed_gradients(rows.where(~F.col("_test")), HOUSE_SPEC, scaler, epochs)
    params_table(spark, params).write.mode("overwrite").parquet(f"{target}/model")
    _save_scaler(spark, scaler, HOUSE_FEATURES, f"{target}/input_scaler")
    spark.createDataFrame([("price", ym, ys)], "feature string, mean double, scale double").write.mode(
        "overwrite").parquet(f"{target}/target_scaler")
    test = rows.where(F.col("_test")).select("sale_id", "price", "x")
    scored = test.mapInPandas(score_fn(HOUSE_SPEC, [params], [scaler], 4, ["sale_id", "price"]),
                              "sale_id long, price double, p array<double>")
    return scored.select("sale_id", "price", (F.col("p")[0] * F.lit(ys) + F.lit(ym)).alias("predicted"))


# ---------------------------------------------------------------- return risk

RISK_FEATURES = ["unit_price", "quantity", "discount", "total_amount", "discount_amount", "avg_order_amount",
                 "std_order_amount", "total_spent", "avg_discount", "max_discount", "avg_quantity", "total_quantity"]
RISK_SPEC = NetSpec(hidden=[64, 32, 16], output="sigmoid", loss="bce", dropout=[0.3, 0.2, 0.0])
RISK_EPOCHS, RISK_PATIENCE = 50, 5


def _risk_rows(spark, data_dir) -> DataFrame:
    """All risk lines with inputs, label and split role, kept for the session until the tables change."""
    cache = _cache_key(spark, data_dir, "risk_rows")
    if cache in _FITS:
        return _FITS[cache]
    # Quantiles, profiles, labels and roles all start from these lines: written once, narrow, instead of joined for each.
    key = F.concat_ws(":", F.col("order_id").cast("string"), F.col("line_no").cast("string"))
    more = ["customer_id", "unit_price", "quantity", "discount_amount", "_h"]
    risk = risk_lines(OrderTables.load(spark, data_dir)).withColumn("_h", split_hash(key)).select("order_id", "line_no", "discount", "net", *more).checkpoint()
    df = O.return_risk_labels(risk, keep=more).withColumnRenamed("total_amount", "net").withColumn("_kt", key)
    roles = split_roles(df, key, [F.col("_h"), F.col("_kt")], _hash_bucket(F.col("_h")), is_test_hash("_h"))
    rows = O.lines_with_profile(roles, O.customer_discount_profile(risk), keep=["return_risk", "role", "_kt", "_h"]).select(
        "order_id", "line_no", "return_risk", "role", *(F.col(c).cast("double").alias(c) for c in RISK_FEATURES),
        F.xxhash64("_kt").alias("_part"), F.col("_h").alias("_key")).checkpoint()
    _FITS[cache] = rows.select(
        "order_id", "line_no", "return_risk", "role", F.array(*RISK_FEATURES).alias("x"),
        F.array(F.col("return_risk").cast("double")).alias("y"), F.array(F.col("role")).alias("_r"),
        F.array(F.lit(1.0)).alias("w"), "_part", "_key")
    return _FITS[cache]


def fit_return_risk(spark: SparkSession, data_dir: str, training_losses: bool = False):
    """The return-risk network (64-32-16 ReLU with dropout 0.3 and 0.2, sigmoid, cross-entropy),
    early-stopped after 5 epochs without a better validation loss; kept for the session
    until the tables change.  Only with `training_losses` does the history surely tell how training rows fared."""
    key = _cache_key(spark, data_dir, "return_risk")
    if key not in _FITS or (training_losses and _FITS[key][0].history[0][0]["loss"] is None):
        rows = _risk_rows(spark, data_dir)
        fit = train_networks(rows.withColumnRenamed("role", "_role").withColumnRenamed("_r", "role"), RISK_SPEC,
                             len(RISK_FEATURES), 1, RISK_EPOCHS, patience=RISK_PATIENCE, max_rows=MAX_LABELLED, training_losses=training_losses)
        test = rows.where(F.col("role") == 2).select("order_id", "line_no", "return_risk", "x")
        scored = test.mapInPandas(score_fn(RISK_SPEC, fit.params, fit.scalers, len(RISK_FEATURES),
                                           ["order_id", "line_no", "return_risk", "x"]),
                                  "order_id long, line_no int, return_risk int, x array<double>, p array<double>")
        scored = scored.select("order_id", "line_no", "return_risk", "x",
                               F.col("p")[0].alias("probability")).checkpoint()
        bg = [r["x"] for r in scored.where(F.col("probability") > 0.5).orderBy("order_id", "line_no")
              .limit(100).select("x").collect()]
        if not bg:
            bg = [r["x"] for r in scored.orderBy("order_id", "line_no").limit(100).select("x").collect()]
        _FITS[key] = (fit, scored, _matrix_of(bg))
    return _FITS[key]


def _matrix_of(rows) -> np.ndarray:
    return np.array([[np.nan if v is None else v for v in row] for row in rows], dtype=float)


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-epoch loss and accuracy on training and validation rows of the return-risk network."""
    fit, _, _ = fit_return_risk(spark, data_dir, training_losses=True)
    best = fit.best_epoch[0]
    rows = [(int(h["epoch"]), h["loss"], h["accuracy"], h["val_loss"], h["val_accuracy"], int(h["epoch"]) == best)
            for h in fit.history[0]]
    return spark.createDataFrame(rows, "epoch int, loss double, accuracy double, val_loss double, "
                                       "val_accuracy double, best_epoch boolean")


def _attributed(lines: DataFrame, fit, background: np.ndarray) -> DataFrame:
    """order_id, line_no, probability and `shap`, an array of (feature, shap_value), of scored lines."""
    ids = ["order_id", "line_no", "probability"]
    fn = shap_fn(RISK_SPEC, fit.params[0], fit.scalers[0], background, len(RISK_FEATURES), ids)
    named = F.zip_with(F.array(*map(F.lit, RISK_FEATURES)), "shap", lambda f, v: F.struct(f.alias("feature"), v.alias("shap_value")))
    return lines.select(*ids, "x").mapInPandas(
        fn, "order_id long, line_no int, probability double, shap array<double>").select(*ids, named.alias("shap"))


def _shap(spark, data_dir) -> DataFrame:
    fit, scored, bg = fit_return_risk(spark, data_dir)
    return _attributed(scored, fit, bg).select("order_id", "line_no", F.inline("shap"))


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribution of each test line's risk probability to its 12 features (DeepLIFT rescale,
    averaged over the first 100 flagged test lines as background)."""
    return _shap(spark, data_dir)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk features ranked by mean absolute attribution, beside mean absolute first-layer weight."""
    fit, _, _ = fit_return_risk(spark, data_dir)
    w1 = np.abs(fit.params[0][0]).mean(axis=1)
    weights = spark.createDataFrame([(f, float(v)) for f, v in zip(RISK_FEATURES, w1)],
                                    "feature string, mean_abs_weight double")
    shap = _shap(spark, data_dir).groupBy("feature").agg(F.avg(F.abs("shap_value")).alias("mean_abs_shap"))
    t = shap.join(weights, "feature", "right").select("feature", F.coalesce("mean_abs_shap", F.lit(0.0)).alias(
        "mean_abs_shap"), "mean_abs_weight")
    w = Window.orderBy(F.col("mean_abs_shap").desc(), F.col("feature"))
    return t.select("feature", "mean_abs_shap", "mean_abs_weight", F.row_number().over(w).alias("importance_rank"))


def return_risk_explained(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flagged held-out lines (probability > 0.5) with each feature that moves their risk by
    more than 0.01, marked 'raises' or 'lowers'.

    Saves the model, the test loss and accuracy, and the attributions of flagged lines.
    """
    target = out_dir or artifact_dir(spark, "return_risk_explained")
    fit, scored, bg = fit_return_risk(spark, data_dir)
    params_table(spark, fit.params[0]).write.mode("overwrite").parquet(f"{target}/model")
    _save_scaler(spark, fit.scalers[0], RISK_FEATURES, f"{target}/scaler")
    sc = scored.select(F.lit(0).alias("_g"), F.col("return_risk").alias("y"), F.col("probability").alias("p"),
                       (F.col("probability") > 0.5).cast("int").alias("pred"))
    M.model_loss(sc, ["_g"]).join(M.accuracy(sc, ["_g"]), "_g").drop("_g").write.mode("overwrite").json(
        f"{target}/test_metrics")
    attr = _attributed(scored.where(F.col("probability") > 0.5), fit, bg).select(
        "order_id", "line_no", "probability", F.inline("shap"))
    attr.write.mode("overwrite").parquet(f"{target}/flagged_attributions")
    back = spark.read.parquet(f"{target}/flagged_attributions")
    return back.where(F.abs("shap_value") > 0.01).select(
        "order_id", "line_no", "probability", "feature", F.col("shap_value").alias("contribution"),
        F.when(F.col("shap_value") > 0, F.lit("raises")).otherwise(F.lit("lowers")).alias("direction"))


# ---------------------------------------------------------------- category propensity

CATEGORY_FEATURES = ["total_orders", "total_spent", "avg_order_value", "std_order_value", "customer_lifetime",
                     "avg_days_between_orders", "unique_categories", "category_diversity", "category_orders",
                     "category_spent", "avg_category_order", "category_lifetime", "category_order_frequency",
                     "total_amount", "order_year", "order_month", "order_day", "order_dayofweek", "order_quarter",
                     "days_since_last_order"]
CATEGORY_SPEC = NetSpec(hidden=[64, 32, 16], output="sigmoid", loss="bce", dropout=[0.3, 0.3, 0.3])
CATEGORY_EPOCHS, CATEGORY_PATIENCE = 100, 10


def _category_roles(pairs: DataFrame, cats: list[int]) -> list[Column]:
    """Per category the role of a pair for its network: the first fifth of its pairs, and of all others, in hash order
    are test rows (2), the last fifth of the rest validates (1).

    The order is the same for all networks, so a few places in it tell every role.
    """
    order, bucket = ["_h", "_kt"], _hash_bucket(F.col("_h"))
    own = [(F.col("category_id") == c) == is_own for c in cats for is_own in (True, False)]
    upto = lambda end: F.lit(False) if end is None else F.struct(*order) <= F.struct(*(F.lit(end[c]).alias(c) for c in order))
    ends = ordered_keys(pairs, order, bucket, [(c, lambda n: math.ceil(n * 0.2)) for c in own])
    tests = [(own[i] & upto(ends[i])) | (own[i + 1] & upto(ends[i + 1])) for i in range(0, len(own), 2)]
    ends = ordered_keys(pairs, order, bucket, [(~t, lambda n: math.floor(n * 0.8 + 1e-9)) for t in tests])
    return [F.when(t, 2).when(upto(end), 0).otherwise(1) for t, end in zip(tests, ends)]


def _category_fit(spark, data_dir, target, epochs=CATEGORY_EPOCHS):
    """Pairs with inputs and roles, their categories and one fitted network for each, saved under `target`.

    The fit is kept for the session until the tables change.
    """
    cache = (*_cache_key(spark, data_dir, "categories"), epochs)
    if cache not in _FITS:
        t = OrderTables.load(spark, data_dir)
        ids = O.category_ids(t.categories)
        mat = _matrix(t)
        key = F.concat_ws(":", F.col("customer_id"), F.col("category_id").cast("string"))
        mat = mat.withColumn("_kt", key).withColumn("_h", split_hash(key)).checkpoint()
        present = sorted(r[0] for r in mat.select("category_id").distinct().collect())
        cats = [c for c in ids if c in present]
        roles = _category_roles(mat, cats)
        rows = mat.select(
            "customer_id", "category_id", "_kt",
            F.array(*[F.col(c).cast("double") for c in CATEGORY_FEATURES]).alias("x"),
            F.array(*[(F.col("category_id") == F.lit(c)).cast("double") for c in cats]).alias("y"),
            F.array(*roles).alias("role"),
            F.array(*[F.lit(1.0) for _ in cats]).alias("w"),
            F.xxhash64("_kt").alias("_part"), F.col("_h").alias("_key")).checkpoint()
        fit = train_networks(rows, CATEGORY_SPEC, len(CATEGORY_FEATURES), len(cats), epochs, patience=CATEGORY_PATIENCE,
                             max_rows=MAX_LABELLED, training_losses=False)
        _FITS[cache] = rows, cats, fit
    rows, cats, fit = _FITS[cache]
    for k, c in enumerate(cats):
        params_table(spark, fit.params[k], model=c).write.mode("overwrite").parquet(f"{target}/models/category={c}")
        _save_scaler(spark, fit.scalers[k], CATEGORY_FEATURES, f"{target}/scalers/category={c}")
    return rows, cats, fit


def category_propensity(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        epochs: int = CATEGORY_EPOCHS) -> DataFrame:
    """One binary network per category on the 20 pair features, all trained in one pass.

    Per target: stratified 80/20 split on 'customer_id:category_id', training-mean fill,
    training scaler, last 20% of training rows (hash order) validate, early stopping
    after 10 epochs.  Writes per-category models, reports, confusion counts and curves.
    """
    target = out_dir or artifact_dir(spark, "category_propensity")
    rows, cats, fit = _category_fit(spark, data_dir, target, epochs)
    categories = read_table(spark, data_dir, "categories")
    scored = rows.mapInPandas(score_fn(CATEGORY_SPEC, fit.params, fit.scalers, len(CATEGORY_FEATURES),
                                       ["customer_id", "category_id", "y", "role"]),
                              "customer_id string, category_id int, y array<double>, role array<int>, "
                              "p array<double>")
    per_model = scored.select(F.posexplode(F.arrays_zip("y", "role", "p")).alias("_k", "_v")).select(
        F.element_at(F.array(*[F.lit(c) for c in cats]), F.col("_k") + 1).alias("category_id"),
        F.col("_v.y").cast("int").alias("y"), F.col("_v.role").alias("role"), F.col("_v.p").alias("p"))
    test = per_model.where(F.col("role") == 2).select("category_id", "y", "p",
                                                      (F.col("p") >= 0.5).cast("int").alias("pred"))
    test = test.checkpoint()
    M.confusion_matrix(test, ["category_id"]).write.mode("overwrite").parquet(f"{target}/confusion")
    M.roc_curve(test, ["category_id"]).write.mode("overwrite").parquet(f"{target}/roc_curve")
    M.pr_curve(test, ["category_id"]).write.mode("overwrite").parquet(f"{target}/pr_curve")
    rep = M.classification_report(test, ["category_id"]).where(F.col("row_label") == "1").select(
        "category_id", F.col("precision").alias("precision_1"), F.col("recall").alias("recall_1"),
        F.col("f1_score").alias("f1_1"))
    bal = M.class_balance(test, ["category_id"]).select("category_id", F.col("samples").alias("test_rows"),
                                                        "positives")
    acc = M.accuracy(test, ["category_id"]).select("category_id", "accuracy")
    auc = M.roc_auc(test, ["category_id"])
    names = categories.select("category_id", "category_name")
    out = (bal.join(acc, "category_id").join(rep, "category_id").join(auc, "category_id")
           .join(F.broadcast(names), "category_id")
           .select("category_id", "category_name", "test_rows", "positives", "accuracy", "precision_1", "recall_1",
                   "f1_1", F.col("auc").alias("roc_auc")))
    out.write.mode("overwrite").partitionBy("category_id").json(f"{target}/reports")
    return out


def risk_line_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return-risk probability of every risk line (training, validation and test alike)
    from the fitted return-risk network, with the line's split role."""
    fit, _, _ = fit_return_risk(spark, data_dir)
    rows = _risk_rows(spark, data_dir)
    scored = rows.select("order_id", "line_no", "return_risk", "role", "x").mapInPandas(
        score_fn(RISK_SPEC, fit.params, fit.scalers, len(RISK_FEATURES),
                 ["order_id", "line_no", "return_risk", "role"]),
        "order_id long, line_no int, return_risk int, role int, p array<double>")
    part = F.when(F.col("role") == 0, F.lit("train")).when(F.col("role") == 1, F.lit("validation")).otherwise(
        F.lit("test"))
    return scored.select("order_id", "line_no", "return_risk", part.alias("part"),
                         F.col("p")[0].alias("probability"))


def category_pair_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every purchased customer-category pair scored by every category's saved network: the
    base of targeting lists.  is_test marks the rows held out from that network."""
    target = out_dir or artifact_dir(spark, "category_pair_scores")
    rows, cats, _ = _category_fit(spark, data_dir, target)
    params = [load_network(spark.read.parquet(f"{target}/models/category={c}"), CATEGORY_SPEC, len(CATEGORY_FEATURES)) for c in cats]
    scalers = [_load_scaler(spark, CATEGORY_FEATURES, f"{target}/scalers/category={c}") for c in cats]
    scored = rows.mapInPandas(score_fn(CATEGORY_SPEC, params, scalers, len(CATEGORY_FEATURES), ["customer_id", "category_id", "role"]),
                              "customer_id string, category_id int, role array<int>, p array<double>")
    each = F.zip_with("role", "p", lambda r, p: F.struct((r == 2).alias("is_test"), p.alias("probability")))
    return scored.select("customer_id", "category_id", F.posexplode(each).alias("_k", "_v")).select(
        "customer_id", "category_id", F.get(F.array(*map(F.lit, cats)), F.col("_k")).alias("target_category_id"), "_v.*")


def risk_line_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three strongest reasons for every order line that the return-risk network flags."""
    fit, tested, bg = fit_return_risk(spark, data_dir)
    ids = ["order_id", "line_no"]
    scored = _risk_rows(spark, data_dir).select(*ids, "x").mapInPandas(
        score_fn(RISK_SPEC, fit.params, fit.scalers, len(RISK_FEATURES), [*ids, "x"]),
        "order_id long, line_no int, x array<double>, p array<double>")
    flagged = scored.select(*ids, "x", F.col("p")[0].alias("probability")).where("probability > 0.5").checkpoint()
    if tested.where("probability > 0.5").isEmpty():
        first = flagged.orderBy(*ids).limit(100).select("x").collect()
        bg = _matrix_of([r["x"] for r in first]) if first else bg
    by_size = F.transform("shap", lambda s: F.struct((-F.abs(s["shap_value"])).alias("size"), s["feature"].alias("feature"),
                                                     s["shap_value"].alias("contribution")))
    top = F.slice(F.array_sort(by_size), 1, 3)
    return _attributed(flagged, fit, bg).select(*ids, "probability", F.posexplode(top).alias("_at", "_r")).select(
        *ids, "probability", (F.col("_at") + 1).alias("reason_rank"), "_r.feature", "_r.contribution",
        F.when(F.col("_r.contribution") > 0, F.lit("raises")).otherwise(F.lit("lowers")).alias("direction"))
