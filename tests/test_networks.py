"""Laws of the network jobs: gradients, attribution additivity, early stopping, quality."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from orderlens.plans import networks as J
from tests.conftest import sf_dir


def test_reorder_prediction_quality(spark, scratch_dir):
    rows = J.reorder_prediction(spark, sf_dir("sf0.01"), out_dir=f"{scratch_dir}/reorder").collect()
    y = np.array([r["will_order_again"] for r in rows])
    p = np.array([r["predicted"] for r in rows])
    assert (p == y).mean() >= max(y.mean(), 1 - y.mean()) - 0.02
    if 0 < y.sum() < len(y):
        assert (p[y == 1] == 1).mean() > 0
    again = J.reorder_prediction(spark, sf_dir("sf0.01"), out_dir=f"{scratch_dir}/reorder2").collect()
    assert sorted(r["customer_id"] for r in again) == sorted(r["customer_id"] for r in rows)


def test_house_price_network_quality(spark, scratch_dir):
    rows = J.house_price_network(spark, sf_dir("sf0.01"), out_dir=f"{scratch_dir}/hpn").collect()
    y = np.array([r["price"] for r in rows])
    p = np.array([r["predicted"] for r in rows])
    assert math.sqrt(((y - p) ** 2).mean()) <= 0.5 * y.std()


def test_category_propensity_laws(spark, scratch_dir):
    d = sf_dir("sf0.01")
    rows = J.category_propensity(spark, d, out_dir=f"{scratch_dir}/cat").collect()
    from orderlens.plans.orders import customer_category_pairs
    pairs = customer_category_pairs(spark, d).collect()
    n = len(pairs)
    for r in rows:
        pos = sum(1 for p in pairs if p["category_id"] == r["category_id"])
        assert r["positives"] == math.ceil(0.2 * pos)
        assert r["test_rows"] == math.ceil(0.2 * pos) + math.ceil(0.2 * (n - pos))
        share = max(r["positives"], r["test_rows"] - r["positives"]) / r["test_rows"]
        assert r["accuracy"] >= share - 0.02


def test_risk_line_scores_cover_all_lines(spark):
    d = sf_dir("sf0.01")
    got = J.risk_line_scores(spark, d)
    from orderlens.plans.orders import order_lines
    assert got.count() == order_lines(spark, d).count()
    assert got.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    _, scored, _ = J.fit_return_risk(spark, d)
    test = {(r["order_id"], r["line_no"]): r["probability"] for r in scored.collect()}
    mine = {(r["order_id"], r["line_no"]): r["probability"] for r in got.where("part = 'test'").collect()}
    assert mine.keys() == test.keys() and all(abs(mine[k] - test[k]) < 1e-12 for k in mine)


def test_pair_scores_come_from_reloaded_networks(spark, scratch_dir):
    d, out = sf_dir("sf0.01"), f"{scratch_dir}/pairs"
    got = J.category_pair_scores(spark, d, out_dir=out).toPandas()
    rows, cats, fit = J._category_fit(spark, d, f"{scratch_dir}/again")
    assert len(got) == rows.count() * len(cats)
    assert not got.duplicated(["customer_id", "category_id", "target_category_id"]).any()
    assert got["probability"].between(0, 1).all() and got["is_test"].notna().all()
    before = rows.mapInPandas(J.score_fn(J.CATEGORY_SPEC, fit.params, fit.scalers, len(J.CATEGORY_FEATURES), ["customer_id", "category_id"]),
                              "customer_id string, category_id int, p array<double>").toPandas()
    own = got.pivot(index=["customer_id", "category_id"], columns="target_category_id", values="probability")
    want = before.set_index(["customer_id", "category_id"])["p"].loc[own.index]
    assert np.allclose(own[cats].to_numpy(), np.stack(want.to_list()), atol=1e-12)
    hit = (got["category_id"] == got["target_category_id"]).astype(float)
    share = hit[~got["is_test"]].groupby(got["target_category_id"]).mean()
    test = got["is_test"]
    guess = got["target_category_id"].map(share)
    assert ((got["probability"] - hit)[test] ** 2).mean() < ((guess - hit)[test] ** 2).mean()


def test_risk_line_reasons_agree_with_attributions(spark):
    d = sf_dir("sf0.01")
    got = J.risk_line_reasons(spark, d).toPandas()
    lines = got.groupby(["order_id", "line_no"])
    assert (lines.size() == 3).all() and (lines["reason_rank"].sum() == 6).all()
    ranked = got.sort_values(["order_id", "line_no", "reason_rank"])
    falls = ranked["contribution"].abs().groupby([ranked["order_id"], ranked["line_no"]]).diff().dropna()
    assert (falls <= 0).all()
    both = J.shap_values(spark, d).toPandas().merge(got, on=["order_id", "line_no", "feature"])
    assert len(both) and np.allclose(both["shap_value"], both["contribution"], atol=1e-9)
    flagged = lines.size().reset_index()[["order_id", "line_no"]].assign(flagged=1)
    risk = J._risk_rows(spark, d).select("order_id", "line_no", "return_risk").toPandas().merge(flagged, "left")
    assert risk.loc[risk["flagged"] == 1, "return_risk"].mean() >= 0.5
    assert (risk.loc[risk["return_risk"] == 1, "flagged"] == 1).mean() >= 0.5


def test_risk_rows_join_the_order_lines_once(spark, monkeypatch):
    """Labels, profiles and roles start from lines that are joined and written once."""
    joined, lines = [], J.risk_lines
    monkeypatch.setattr(J, "_FITS", {})
    monkeypatch.setattr(J, "risk_lines", lambda t: joined.append(lines(t)) or joined[-1])
    rows = J._risk_rows(spark, sf_dir("sf0.001"))
    assert len(joined) == 1 and rows.count() == joined[0].count()
    assert rows.inputFiles() == []
