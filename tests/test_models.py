"""Laws of the MLlib-backed model jobs (no exact SQL twin: fits are iterative)."""

import math

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from orderlens.functions.columns import is_test
from orderlens.operators import forest
from orderlens.plans import models as J
from orderlens.sources.tables import read_table
from tests.conftest import sf_dir

D = None


def _d():
    return sf_dir("sf0.01")


def test_credit_tree_holdout(spark, scratch_dir):
    out = J.credit_tree_holdout(spark, _d(), out_dir=f"{scratch_dir}/tree").collect()
    acc = sum(r["approved"] == r["predicted"] for r in out) / len(out)
    assert acc >= 0.98 and len(out) > 0


def test_tree_leaf_profile(spark):
    leaves = J.tree_leaf_profile(spark, _d()).collect()
    n = spark.read.parquet(f"{_d()}/credit_applications.parquet").count()
    assert sum(r["rows"] for r in leaves) == n
    assert all(r["rows"] == r["approved_rows"] + r["rejected_rows"] for r in leaves)
    assert len({r["rule"] for r in leaves}) == len(leaves)


def test_credit_approval_service(spark, scratch_dir):
    out = J.credit_approval_service(spark, _d(), out_dir=f"{scratch_dir}/svc")
    rows = out.collect()
    rule = [(r["credit_score"] > 650 and r["income"] > 5 and r["has_default"] == 0) for r in rows]
    agree = sum((r["prediction"] == "Approved") == ok for r, ok in zip(rows, rule)) / len(rows)
    assert agree >= 0.98
    assert len({r["request_id"] for r in rows}) == len(rows)
    again = PipelineModel.load(f"{scratch_dir}/svc/model")
    back = J.approval_decisions(again, out.select("request_id", *J.CREDIT_FEATURES))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows))


def test_house_price_forest(spark, scratch_dir):
    out = J.house_price_forest(spark, _d(), out_dir=f"{scratch_dir}/rf").collect()
    y = np.array([r["price"] for r in out])
    p = np.array([r["predicted"] for r in out])
    assert math.sqrt(np.mean((y - p) ** 2)) <= 0.5 * y.std()
    train = [r["price"] for r in read_table(spark, _d(), "house_sales").where(~is_test(F.col("sale_id"))).collect()]
    assert min(train) <= p.min() and p.max() <= max(train)
    assert spark.read.parquet(f"{scratch_dir}/rf/model/subtrees").count() == 50


def _plain_tree(X, y, w, x):
    """The prediction of one row by a tree that tries every cut, built along the row's own path."""
    mean = np.average(y, weights=w)
    best, cut = ((y - mean) ** 2 * w).sum() - 1e-6, None
    for j in range(X.shape[1]):
        values = np.unique(X[:, j])
        for a, b in zip(values, values[1:]):
            low = X[:, j] <= a
            left = sum(((y[s] - np.average(y[s], weights=w[s])) ** 2 * w[s]).sum() for s in (low, ~low))
            if left < best - 1e-9:
                best, cut = left, (j, (a + b) / 2)
    if cut is None:
        return mean
    side = (X[:, cut[0]] <= cut[1]) == (x[cut[0]] <= cut[1])
    return _plain_tree(X[side], y[side], w[side], x)


def test_tree_tries_every_cut():
    rng = np.random.default_rng(4)
    X, y, w = np.round(rng.normal(size=(90, 3)), 1), rng.normal(size=90) * 100, rng.poisson(1.0, 90)
    got = forest.tree_values(forest.grow_tree(X, y, w), X)
    used = w > 0
    assert np.allclose(got, [_plain_tree(X[used], y[used], w[used], x) for x in X])
    constant = forest.grow_tree(X, np.full(90, 7.0), w)
    assert constant["value"].tolist() == [7.0]


def test_forest_in_parts_predicts_like_one_in_whole_trees(spark):
    """With few rows a task the cluster cuts the upper levels; quality stays and rows keep their trees."""
    rng = np.random.default_rng(6)
    x = rng.random((3000, 2))
    rows = spark.createDataFrame([(i, float(a), float(b), float(a * 10 + (b > 0.5) * 5)) for i, (a, b) in enumerate(x)], "id long, a double, b double, y double")
    train, test = rows.where("id % 4 > 0"), rows.where("id % 4 = 0")
    for size in (200, 1 << 18):  # an error of under one per cent of the variance
        model = forest.fit_forest(train, ["a", "b"], "y", "id", trees=5, rows_per_task=size)
        got = model.predict(test, "id").join(test, "id").toPandas()
        assert len(got) == 750 and ((got["predicted"] - got["y"]) ** 2).mean() < 0.01 * got["y"].var()
        assert (model.upper is None) == (size > 200)


def _kmeans_cost(X, labels, C):
    return float(sum(((X[labels == i] - c) ** 2).sum() for i, c in enumerate(C)))


def _best_lloyd(X, k, seeds=10):
    best = None
    for s in range(seeds):
        rng = np.random.default_rng(s)
        C = [X[rng.integers(len(X))]]
        for _ in range(k - 1):
            d2 = np.min([((X - c) ** 2).sum(1) for c in C], axis=0)
            C.append(X[rng.choice(len(X), p=d2 / d2.sum())])
        C = np.array(C)
        for _ in range(300):
            lab = np.argmin([((X - c) ** 2).sum(1) for c in C], axis=0)
            newC = np.array([X[lab == i].mean(0) if (lab == i).any() else C[i] for i in range(k)])
            if np.allclose(newC, C):
                break
            C = newC
        cost = _kmeans_cost(X, lab, C)
        best = cost if best is None else min(best, cost)
    return best


def test_spending_kmeans_fixed_point(spark, scratch_dir):
    out = J.spending_kmeans(spark, _d(), out_dir=f"{scratch_dir}/km").collect()
    from orderlens.plans.segments import spend_totals
    pts = {r["customer_id"]: (float(r["total_orders"]), r["total_spent"]) for r in spend_totals(spark, _d()).collect()}
    centers = sorted({r["cluster"]: (r["center_orders"], r["center_spent"]) for r in out}.items())
    C = np.array([c for _, c in centers])
    assert [c[1] for c in C] == sorted(c[1] for c in C)
    X, lab = [], []
    for r in out:
        x = np.array(pts[r["customer_id"]])
        d = ((C - x) ** 2).sum(1)
        assert r["cluster"] == int(np.argmin(d))
        X.append(x)
        lab.append(r["cluster"])
    X, lab = np.array(X), np.array(lab)
    for i, c in enumerate(C):
        m = X[lab == i].mean(0)
        assert np.allclose(m, c, rtol=1e-6)
    assert _kmeans_cost(X, lab, C) <= 1.05 * _best_lloyd(X, 4)


def _svm_min_objective(X, y, C=1.0, epochs=400):
    """Near-exact minimum of 1/2|w|^2 + C sum hinge: dual coordinate descent with a weakly
    regularised bias column, then an exact search of the bias over the hinge breakpoints."""
    n = len(y)
    B = 10.0
    Xa = np.hstack([X, np.full((n, 1), B)])
    a = np.zeros(n)
    w = np.zeros(Xa.shape[1])
    Q = (Xa * Xa).sum(1)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(n):
            g = y[i] * Xa[i] @ w - 1
            new = min(max(a[i] - g / Q[i], 0), C)
            if new != a[i]:
                w += (new - a[i]) * y[i] * Xa[i]
                a[i] = new
    wv = w[:-1]

    def obj(wv, b):
        return 0.5 * wv @ wv + C * np.maximum(0, 1 - y * (X @ wv + b)).sum()

    cands = np.concatenate([[w[-1] * B], y - X @ wv])
    b = min(cands, key=lambda t: obj(wv, t))
    return obj(wv, b)


def test_credit_linear_svm(spark):
    r = J.credit_linear_svm(spark, _d()).first()
    assert r["w_income"] < 0 < r["w_debt"]
    x, _ = J._scaled_credit(spark, _d())
    rows = x.collect()
    X = np.array([[q["income"], q["debt"]] for q in rows])
    y = np.array([1.0 if q["risky"] == 1 else -1.0 for q in rows])
    share = max((y > 0).mean(), (y < 0).mean())
    assert r["train_accuracy"] >= share
    w = np.array([r["w_income"], r["w_debt"]])
    obj = 0.5 * w @ w + np.maximum(0, 1 - y * (X @ w + r["intercept"])).sum()
    assert obj <= 1.01 * _svm_min_objective(X, y)


def test_support_vectors_and_surface(spark):
    r = J.credit_linear_svm(spark, _d()).first()
    sv = J.support_vectors(spark, _d())
    x, _ = J._scaled_credit(spark, _d())
    y = F.when(F.col("risky") == 1, 1.0).otherwise(-1.0)
    m = F.lit(r["w_income"]) * F.col("income") + F.lit(r["w_debt"]) * F.col("debt") + F.lit(r["intercept"])
    want = {q["application_id"] for q in x.where(y * m <= 1 + 1e-6).collect()}
    assert {q["application_id"] for q in sv.collect()} == want
    g = J.decision_surface(spark, _d())
    assert g.count() == 900 and g.select("income_index", "debt_index").distinct().count() == 900


def test_credit_risk_svm(spark):
    out = J.credit_risk_svm(spark, _d()).collect()
    acc = sum(r["risky"] == r["predicted"] for r in out) / len(out)
    share = max(sum(r["risky"] for r in out), sum(1 - r["risky"] for r in out)) / len(out)
    assert acc >= share - 0.05


def test_linear_svm_follows_changed_tables(spark, scratch_dir):
    folder = f"{scratch_dir}/changed"
    rows = spark.read.parquet(f"{sf_dir('sf0.001')}/credit_applications.parquet")
    rows.write.parquet(f"{folder}/credit_applications.parquet")
    first = J.credit_linear_svm(spark, folder).first()
    rows.withColumn("debt", 100 - rows["debt"]).write.mode("overwrite").parquet(f"{folder}/credit_applications.parquet")
    spark.catalog.refreshByPath(folder)
    assert J.credit_linear_svm(spark, folder).first() != first


def test_risk_svm_writes_its_accuracy(spark, scratch_dir):
    rows = J.credit_risk_svm(spark, sf_dir("sf0.001"), out_dir=f"{scratch_dir}/svm").collect()
    written = spark.read.json(f"{scratch_dir}/svm/test_accuracy").first()["accuracy"]
    assert abs(written - sum(r["risky"] == r["predicted"] for r in rows) / len(rows)) < 1e-9
