"""Order jobs against their reference SQL at scale 0.01, and on the table copy with odd rows."""

import numpy as np
import pytest

from orderlens.plans import orders as J
from orderlens.plans import orders_sql as S
from tests.conftest import sf_dir
from tests.oracle import assert_same, duck

CASES = [
    (J.order_history, S.ORDER_HISTORY_SQL, ["order_id", "line_no"]),
    (J.rejected_order_lines, S.REJECTED_ORDER_LINES_SQL, ["order_id", "line_no"]),
    (J.order_lines, S.ORDER_LINES_SQL, ["order_id", "line_no"]),
    (J.customer_spend, S.CUSTOMER_SPEND_SQL, ["customer_id"]),
    (J.cohort_retention, S.COHORT_RETENTION_SQL, ["cohort", "months_since"]),
    (J.recent_order_label, S.RECENT_ORDER_LABEL_SQL, ["customer_id"]),
    (J.reorder_dataset, S.REORDER_DATASET_SQL, ["customer_id"]),
    (J.customer_category_summary, S.CUSTOMER_CATEGORY_SUMMARY_SQL, ["customer_id", "category_id"]),
    (J.category_metrics, S.CATEGORY_METRICS_SQL, ["category_id"]),
    (J.customer_discount_profile, S.CUSTOMER_DISCOUNT_PROFILE_SQL, ["customer_id"]),
    (J.lines_with_profile, S.LINES_WITH_PROFILE_SQL, ["order_id", "line_no"]),
    (J.line_discount_ratio, S.LINE_DISCOUNT_RATIO_SQL, ["order_id", "line_no"]),
    (J.customer_features, S.CUSTOMER_FEATURES_SQL, ["customer_id"]),
    (J.customer_category_features, S.CUSTOMER_CATEGORY_FEATURES_SQL, ["customer_id", "category_id"]),
    (J.rfm_metrics, S.RFM_METRICS_SQL, ["customer_id"]),
    (J.purchase_tenure, S.PURCHASE_TENURE_SQL, ["customer_id"]),
    (J.customer_category_pairs, S.CUSTOMER_CATEGORY_PAIRS_SQL, ["customer_id", "category_id"]),
    (J.category_share, S.CATEGORY_SHARE_SQL, ["customer_id", "category_id"]),
    (J.min_purchase_filter, S.MIN_PURCHASE_FILTER_SQL, ["customer_id"]),
    (J.customer_category_ranking, S.CUSTOMER_CATEGORY_RANKING_SQL, ["customer_id", "category_id"]),
    (J.top_spenders, S.TOP_SPENDERS_SQL, ["spend_rank"]),
    (J.line_amounts, S.LINE_AMOUNTS_SQL, ["order_id", "line_no"]),
    (J.order_date_parts, S.ORDER_DATE_PARTS_SQL, ["order_id"]),
    (J.cyclic_month, S.CYCLIC_MONTH_SQL, ["order_id"]),
    (J.line_quantiles, S.LINE_QUANTILES_SQL, ["column_name", "p"]),
    (J.return_risk_labels, S.RETURN_RISK_LABELS_SQL, ["order_id", "line_no"]),
    (J.category_targets, S.CATEGORY_TARGETS_SQL, ["customer_id", "category_id", "target_category_id"]),
    (J.category_onehot, S.CATEGORY_ONEHOT_SQL, ["customer_id", "category_id"]),
    (J.days_since_last_order, S.DAYS_SINCE_LAST_ORDER_SQL, ["order_id", "line_no"]),
    (J.rolling_mean, S.ROLLING_MEAN_SQL, ["order_id", "line_no"]),
    (J.rolling_std, S.ROLLING_STD_SQL, ["order_id", "line_no"]),
    (J.lag_features, S.LAG_FEATURES_SQL, ["order_id", "line_no"]),
    (J.group_percentiles, S.GROUP_PERCENTILES_SQL, ["order_id", "line_no"]),
    (J.rolling_days, S.ROLLING_DAYS_SQL, ["order_id", "line_no"]),
    (J.latest_per_customer, S.LATEST_PER_CUSTOMER_SQL, ["customer_id"]),
    (J.category_feature_matrix, S.CATEGORY_FEATURE_MATRIX_SQL, ["customer_id", "category_id"]),
    (J.standard_scale, S.STANDARD_SCALE_SQL, ["customer_id"]),
    (J.inverse_scale, S.INVERSE_SCALE_SQL, ["customer_id"]),
    (J.minmax_scale, S.MINMAX_SCALE_SQL, ["customer_id"]),
    (J.robust_scale, S.ROBUST_SCALE_SQL, ["customer_id"]),
    (J.impute_mean, S.IMPUTE_MEAN_SQL, ["customer_id"]),
    (J.impute_median, S.IMPUTE_MEDIAN_SQL, ["customer_id"]),
    (J.impute_mode, S.IMPUTE_MODE_SQL, ["customer_id"]),
    (J.impute_zero, S.IMPUTE_ZERO_SQL, ["customer_id"]),
    (J.drop_missing, S.DROP_MISSING_SQL, ["customer_id"]),
    (J.label_encode, S.LABEL_ENCODE_SQL, ["customer_id"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_order_job_matches_sql(spark, fn, sql, key, sf):
    d = sf_dir(sf)
    assert_same(fn(spark, d), duck(d), sql, key, rel=1e-7, abs_=1e-6)


def test_approximate_quantiles_rank_close_to_the_exact_ones(spark):
    d = sf_dir("sf0.01")
    got = {(r["column_name"], r["p"]): r["value"] for r in J.approx_line_quantiles(spark, d).collect()}
    lines = J.lines_with_profile(spark, d).toPandas()
    exact = {r["column_name"] for r in J.line_quantiles(spark, d).collect()}
    assert len(got) == 6 and {c for c, _ in got} == exact
    for (column, p), value in got.items():
        values = np.sort(lines[column].to_numpy())
        first, last = np.searchsorted(values, value), np.searchsorted(values, value, side="right") - 1
        assert first <= last  # one of the column's own values
        assert first - 0.01 * len(values) <= (len(values) - 1) * p <= last + 0.01 * len(values)
