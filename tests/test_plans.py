"""Scale guards on physical plans: no cartesian products or nested-loop joins, and
filters and column pruning reach the Parquet scans."""

import pytest

from orderlens.plans import applicants, hiring, messages, orders, requests, segments
from tests.conftest import sf_dir

JOBS = [getattr(orders, n) for n in (
    "order_history", "order_lines", "customer_spend", "reorder_dataset", "customer_category_summary",
    "category_metrics", "customer_discount_profile", "lines_with_profile", "customer_features",
    "customer_category_features", "rfm_metrics", "customer_category_pairs", "category_share",
    "customer_category_ranking", "top_spenders", "line_amounts", "days_since_last_order", "rolling_mean",
    "rolling_std", "lag_features", "group_percentiles", "rolling_days", "latest_per_customer",
    "category_feature_matrix", "category_targets", "category_onehot")] + [
    applicants.roc_curve, applicants.classification_report, applicants.stratified_split,
    messages.message_term_counts, hiring.exam_pass_knn, segments.knn_search]


@pytest.mark.parametrize("fn", JOBS, ids=[f.__name__ for f in JOBS])
def test_plan_has_no_pair_explosion(spark, fn):
    plan = fn(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = orders.customer_spend(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    # order_details: only the key, price and quantity are read for gross spend
    assert "loaded_at" not in plan and "freight" not in plan and "contact_name" not in plan
