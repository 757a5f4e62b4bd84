"""Model jobs on MLlib: the credit approval tree and its leaf profile, the approval
service, the house-price forest, spend k-means, and linear and sigmoid-kernel SVMs.

MLlib fits are distributed (histogram aggregation for trees, gradient aggregation for
linear models); only model parameters reach the driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.columns import is_test, split_hash
from orderlens.operators import metrics as M
from orderlens.operators.forest import fit_forest
from orderlens.operators.prep import StandardScale
from orderlens.operators.requests import validate_requests
from orderlens.operators.trees import leaf_expression, tree_leaves
from orderlens.plans.applicants import approval_rule, risk_rule
from orderlens.session import artifact_dir, checkpoint_dir
from orderlens.sources.tables import read_table

CREDIT_FEATURES = ["age", "income", "credit_score", "has_default"]
HOUSE_FEATURES = ["area", "rooms", "building_age", "location_score"]
TREE_DEPTH = 30
TREE_BINS = 1024


def _applications(spark, data_dir) -> DataFrame:
    a = read_table(spark, data_dir, "credit_applications")
    return a.withColumn("approved", approval_rule()).withColumn("risky", risk_rule())


def fit_approval_tree(train: DataFrame) -> PipelineModel:
    """Gini tree grown until pure or depth 30, with 1,024 candidate thresholds per feature."""
    asm = VectorAssembler(inputCols=CREDIT_FEATURES, outputCol="features")
    tree = DecisionTreeClassifier(labelCol="approved", featuresCol="features", impurity="gini",
                                  maxDepth=TREE_DEPTH, maxBins=TREE_BINS, minInstancesPerNode=1, seed=42)
    return Pipeline(stages=[asm, tree]).fit(train)


def tree_leaf_table(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """One row per leaf: rule, predicted class, and the approved/rejected mix of `rows`."""
    spark = rows.sparkSession
    leaves = tree_leaves(model.stages[-1], CREDIT_FEATURES)
    counts = rows.select(leaf_expression(leaves).alias("leaf_id"), "approved").groupBy("leaf_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("approved") == 1).alias("approved_rows"),
        F.count_if(F.col("approved") == 0).alias("rejected_rows"))
    info = spark.createDataFrame([(lf.leaf_id, lf.rule, int(lf.prediction)) for lf in leaves],
                                 "leaf_id int, rule string, predicted int")
    return info.join(counts, "leaf_id", "left").select(
        "leaf_id", "rule", "predicted", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                          for c in ("rows", "approved_rows", "rejected_rows")])


def credit_tree_holdout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decision tree on the approval rule; predictions for held-out applications.

    Saves the tree, the test accuracy and the leaf profile.
    """
    target = out_dir or artifact_dir(spark, "credit_tree_holdout")
    a = _applications(spark, data_dir).withColumn("_test", is_test(F.col("application_id")))
    model = fit_approval_tree(a.where(~F.col("_test")))
    model.write().overwrite().save(f"{target}/model")
    scored = model.transform(a.where(F.col("_test"))).select(
        "application_id", "approved", F.col("prediction").cast("int").alias("predicted"))
    scored.write.mode("overwrite").parquet(f"{target}/predictions")
    out = spark.read.parquet(f"{target}/predictions")
    out.agg(F.avg((F.col("approved") == F.col("predicted")).cast("double")).alias("accuracy")).write.mode(
        "overwrite").json(f"{target}/test_accuracy")
    tree_leaf_table(model, a).write.mode("overwrite").parquet(f"{target}/leaf_profile")
    return out


def tree_leaf_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leaf of the approval tree with its rule, class and mix over all applications."""
    a = _applications(spark, data_dir)
    model = fit_approval_tree(a.where(~is_test(F.col("application_id"))))
    return tree_leaf_table(model, a)


def approval_decisions(model: PipelineModel, valid: DataFrame) -> DataFrame:
    scored = model.transform(valid.select("request_id", *CREDIT_FEATURES))
    return scored.select("request_id", F.when(F.col("prediction") == 1.0, F.lit("Approved"))
                         .otherwise(F.lit("Rejected")).alias("prediction"), *CREDIT_FEATURES)


def train_approval_service(spark: SparkSession, data_dir: str, model_dir: str) -> str:
    """Fits the approval tree on all applications and saves it under `model_dir`."""
    model = fit_approval_tree(_applications(spark, data_dir))
    model.write().overwrite().save(model_dir)
    return model_dir


def credit_approval_service(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Approved/Rejected for every valid credit request from the tree trained on all applications.

    The model is saved and reloaded before scoring; rejected requests are written to a
    quarantine table with their error.
    """
    target = out_dir or artifact_dir(spark, "credit_approval_service")
    model = PipelineModel.load(train_approval_service(spark, data_dir, f"{target}/model"))
    req = read_table(spark, data_dir, "score_requests").where(F.col("endpoint") == "credit").dropDuplicates(
        ["request_id"])
    checked = validate_requests(req)
    checked.write.mode("overwrite").partitionBy("valid").parquet(f"{target}/requests")
    back = spark.read.parquet(f"{target}/requests")
    back.where(~F.col("valid").cast("boolean")).select("request_id", "endpoint", "error").write.mode(
        "overwrite").parquet(f"{target}/quarantine")
    return approval_decisions(model, back.where(F.col("valid").cast("boolean")))


def house_price_forest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """50-tree regression forest (bootstrap, all features per split, no depth limit, seed 42) on house sales.

    Writes test RMSE and r2 and saves the forest.
    """
    target = out_dir or artifact_dir(spark, "house_price_forest")
    h = read_table(spark, data_dir, "house_sales").withColumn("_test", is_test(F.col("sale_id")))
    forest = fit_forest(h.where(~F.col("_test")), HOUSE_FEATURES, "price", "sale_id")
    forest.save(f"{target}/model")
    test = h.where(F.col("_test"))
    pred = test.select("sale_id", "price").join(forest.predict(test, "sale_id"), "sale_id")
    pred.write.mode("overwrite").parquet(f"{target}/predictions")
    out = spark.read.parquet(f"{target}/predictions")
    M.regression_error(out, "price", "predicted").join(M.r2_score(out, "price", "predicted"), "rows").write.mode(
        "overwrite").json(f"{target}/test_error")
    return out


def _assign(points: DataFrame, centers: list[tuple[float, float]], x: str, y: str):
    """Nearest centre (ties to the smaller number) as one column expression."""
    d = [((F.col(x) - F.lit(cx)) * (F.col(x) - F.lit(cx)) + (F.col(y) - F.lit(cy)) * (F.col(y) - F.lit(cy)))
         for cx, cy in centers]
    best = F.lit(0)
    best_d = d[0]
    for i in range(1, len(d)):
        best = F.when(d[i] < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d[i])
    return best


def lloyd_fixed_point(points: DataFrame, centers: list[tuple[float, float]], x: str, y: str,
                      max_rounds: int = 200) -> list[tuple[float, float]]:
    """Lloyd rounds until assignments and means agree; centres ordered by (y, x) each round.

    Means agree within 1e-9 of their size, which the order of summation can't disturb.
    Raises an error if they have not settled after `max_rounds`.
    """
    for _ in range(max_rounds):
        centers = sorted(centers, key=lambda c: (c[1], c[0]))
        rows = points.withColumn("_c", _assign(points, centers, x, y)).groupBy("_c").agg(
            F.avg(x).alias("cx"), F.avg(y).alias("cy")).collect()
        new = [(r["cx"], r["cy"]) for r in sorted(rows, key=lambda r: r["_c"])]
        new = sorted(new, key=lambda c: (c[1], c[0]))
        if len(new) == len(centers) and all(
                math.isclose(a[0], b[0], rel_tol=1e-9, abs_tol=1e-9) and
                math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9) for a, b in zip(new, centers)):
            return new
        centers = new
    raise RuntimeError(f"k-means centres have not settled after {max_rounds} rounds")


def spending_kmeans(spark: SparkSession, data_dir: str, k: int = 4, out_dir: str | None = None) -> DataFrame:
    """Four spend segments by k-means on unscaled (order count, spend).

    MLlib's k-means (k-means|| start, several seeds, best cost) is polished by Lloyd
    rounds to an exact fixed point; clusters are numbered by centre spend ascending.
    """
    from orderlens.plans.segments import spend_totals
    target = out_dir or artifact_dir(spark, "spending_kmeans")
    checkpoint_dir(spark)
    s = spend_totals(spark, data_dir).select("customer_id", F.col("total_orders").cast("double").alias("x"),
                                             F.col("total_spent").alias("y")).checkpoint()
    asm = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(s)
    best = None
    for seed in (42, 7, 99):
        km = KMeans(k=k, seed=seed, maxIter=100, tol=1e-9, featuresCol="features").fit(asm)
        cost = km.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, [tuple(float(v) for v in c) for c in km.clusterCenters()])
    centers = lloyd_fixed_point(s, best[1], "x", "y")
    cdf = spark.createDataFrame([(i, cx, cy) for i, (cx, cy) in enumerate(centers)],
                                "cluster int, center_orders double, center_spent double")
    cdf.write.mode("overwrite").parquet(f"{target}/centres")
    return s.withColumn("cluster", _assign(s, centers, "x", "y")).join(F.broadcast(cdf), "cluster").select(
        "customer_id", "cluster", "center_orders", "center_spent")


SVM_FEATURES = ["income", "debt"]


SVM_MAX_ITER = 100


def fit_linear_svm(df: DataFrame, features: list[str], label: str, c: float = 1.0, max_iter: int = SVM_MAX_ITER):
    """Soft-margin linear SVM: minimise 1/2 |w|^2 + C sum hinge, as LinearSVC with
    regParam = 1 / (C n) and no standardisation.  Each optimiser step is one distributed
    aggregation; 100 steps bring the objective well within 0.1% of its minimum here."""
    n = df.count()
    asm = VectorAssembler(inputCols=features, outputCol="features").transform(df).persist()
    svc = LinearSVC(labelCol=label, featuresCol="features", regParam=1.0 / (c * n), standardization=False,
                    fitIntercept=True, maxIter=max_iter, tol=1e-6, aggregationDepth=2)
    m = svc.fit(asm)
    asm.unpersist()
    return [float(v) for v in m.coefficients], float(m.intercept)


def _risk_svm(spark, data_dir):
    """The scaled applications and the linear risk classifier fitted on them."""
    x, _ = _scaled_credit(spark, data_dir)
    return x, fit_linear_svm(x, SVM_FEATURES, "risky")


def _scaled_credit(spark, data_dir):
    a = _applications(spark, data_dir)
    sc = StandardScale.fit(a, SVM_FEATURES)
    return sc.transform(a, keep=["application_id", "risky"]), sc


def credit_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights, intercept and training accuracy of the linear risk classifier."""
    x, ((wi, wd), b) = _risk_svm(spark, data_dir)
    acc = x.agg(F.avg(((F.lit(wi) * F.col("income") + F.lit(wd) * F.col("debt") + F.lit(b) > 0).cast("int")
                       == F.col("risky")).cast("double"))).first()[0]
    return spark.createDataFrame([(wi, wd, b, float(acc))],
                                 "w_income double, w_debt double, intercept double, train_accuracy double")


def _margin(wi, wd, b, xi="income", xd="debt"):
    return F.lit(wi) * F.col(xi) + F.lit(wd) * F.col(xd) + F.lit(b)


def support_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training applications on or inside the margin of the linear risk classifier."""
    x, ((wi, wd), b) = _risk_svm(spark, data_dir)
    y = F.when(F.col("risky") == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
    return x.select("application_id", "risky", _margin(wi, wd, b).alias("margin")).where(
        y * F.col("margin") <= F.lit(1.0 + 1e-6))


def decision_surface(spark: SparkSession, data_dir: str, size: int = 30) -> DataFrame:
    """Margin of the linear risk classifier on a size x size grid over the scaled range +/- 1."""
    x, ((wi, wd), b) = _risk_svm(spark, data_dir)
    r = x.agg(F.min("income"), F.max("income"), F.min("debt"), F.max("debt")).first()
    lo_i, hi_i, lo_d, hi_d = r[0] - 1, r[1] + 1, r[2] - 1, r[3] + 1
    g = spark.range(size * size).select((F.col("id") / size).cast("int").alias("income_index"),
                                        (F.col("id") % size).cast("int").alias("debt_index"))
    step = lambda lo, hi, idx: F.lit(lo) + F.col(idx) * F.lit((hi - lo) / (size - 1))
    g = g.select("income_index", "debt_index", step(lo_i, hi_i, "income_index").alias("income_scaled"),
                 step(lo_d, hi_d, "debt_index").alias("debt_scaled"))
    return g.withColumn("margin", _margin(wi, wd, b, "income_scaled", "debt_scaled"))


def credit_risk_svm(spark: SparkSession, data_dir: str, landmarks: int = 64, out_dir: str | None = None) -> DataFrame:
    """Sigmoid-kernel SVM on scaled income and debt, approximated by kernel features.

    Each row's features are tanh(gamma x . l) against `landmarks` training rows (the
    smallest split hashes, a fixed-size broadcast), gamma = 1 / (2 x variance of the
    scaled training values); a linear soft-margin SVM with C = 1 is fitted on them.
    Writes the test accuracy.
    """
    target = out_dir or artifact_dir(spark, "credit_risk_svm")
    a = _applications(spark, data_dir).withColumn("_test", is_test(F.col("application_id")))
    train = a.where(~F.col("_test"))
    sc = StandardScale.fit(train, SVM_FEATURES)
    xa = sc.transform(a, keep=["application_id", "risky", "_test"])
    tr = xa.where(~F.col("_test"))
    var = tr.select(F.explode(F.array(*SVM_FEATURES)).alias("v")).agg(F.var_pop("v")).first()[0] or 1.0
    gamma = 1.0 / (len(SVM_FEATURES) * var)
    marks = (tr.withColumn("_h", split_hash(F.col("application_id"), 7)).orderBy("_h", "application_id")
             .limit(landmarks).select(*SVM_FEATURES).collect())
    feats = [F.tanh(F.lit(gamma) * (F.col("income") * F.lit(m["income"]) + F.col("debt") * F.lit(m["debt"])))
             .alias(f"k{i}") for i, m in enumerate(marks)]
    kx = xa.select("application_id", "risky", "_test", *feats)
    names = [f"k{i}" for i in range(len(marks))]
    w, b = fit_linear_svm(kx.where(~F.col("_test")), names, "risky")
    margin = sum((F.lit(wi) * F.col(n) for wi, n in zip(w, names)), F.lit(b))
    out = kx.where(F.col("_test")).select("application_id", "risky", (margin > 0).cast("int").alias("predicted"))
    out.agg(F.avg((F.col("risky") == F.col("predicted")).cast("double")).alias("accuracy")).write.mode(
        "overwrite").json(f"{target}/test_accuracy")
    return out
