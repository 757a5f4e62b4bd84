"""Order jobs: line sets, spend totals, category summaries, sequence features, scalers.

Each function reads the order tables of `data_dir` and returns its result lazily
(apart from small scalar aggregates such as the latest order date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.columns import discount_amount, net_amount, safe_ratio
from orderlens.operators import orders as O
from orderlens.operators import prep as P
from orderlens.operators import windows as W
from orderlens.operators.recommend import recommend
from orderlens.sources.tables import (OrderTables, gross_lines, history_lines, risk_lines, spend_lines,
                                      unique_details, unique_headers)

HISTORY_COLUMNS = ["customer_id", "company_name", "order_id", "line_no", "order_date", "category_id",
                   "category_name", "total_amount"]
SPEND_FEATURES = ["total_orders", "total_spent", "avg_order_value"]


def _t(spark, data_dir) -> OrderTables:
    return OrderTables.load(spark, data_dir)


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-level order history with customer, date, category and net amount."""
    h = history_lines(_t(spark, data_dir))
    return h.select(*[c for c in HISTORY_COLUMNS if c != "total_amount"], F.col("net").alias("total_amount"))


def rejected_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines that the order history leaves out, with the first reason that applies and
    the line's net amount, so that totals can be reconciled."""
    return O.rejected_lines(_t(spark, data_dir))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk lines with price, quantity, discount, customer, date, category and company."""
    r = risk_lines(_t(spark, data_dir))
    return r.select("order_id", "line_no", "product_id", "unit_price", "quantity",
                    F.col("discount").cast("double").alias("discount"), "customer_id", "order_date",
                    "category_id", "company_name")


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer line count, gross spend and mean gross line value."""
    return O.customer_spend(gross_lines(_t(spark, data_dir)))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers followed by the month of their first purchase: buyers and net spend in each later month."""
    return O.cohort_retention(spend_lines(_t(spark, data_dir)))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten products per customer that they never bought, by what customers with the same purchases buy."""
    t = _t(spark, data_dir)
    products = t.products.select("product_id", "discontinued").distinct()
    orders = t.order_headers.select("order_id", "customer_id").distinct().join(t.customers.select("customer_id").distinct(), "customer_id")
    purchases = (t.order_details.select("order_id", "product_id").distinct().join(orders, "order_id")
                 .select("customer_id", "product_id").distinct().join(products.select("product_id"), "product_id", "left_semi"))
    return recommend(purchases, products)


def recent_order_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with an order in the six months before the latest order date."""
    t = _t(spark, data_dir)
    return O.recent_order_label(t.customers, t.order_headers)


def reorder_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend totals with the recent-order label: the reorder model's training table."""
    t = _t(spark, data_dir)
    return O.reorder_dataset(O.customer_spend(gross_lines(t)), O.recent_order_label(t.customers, t.order_headers))


def customer_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and category: distinct orders, net spend, last order date, names."""
    return O.customer_category_summary(history_lines(_t(spark, data_dir)))


def category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: distinct customers and orders, net revenue, mean net line value."""
    t = _t(spark, data_dir)
    headers = unique_headers(t, ("order_id", "customer_id"))
    products = F.broadcast(t.products.select("product_id", "category_id"))
    lines = (unique_details(t).join(headers, "order_id").join(products, "product_id")
             .withColumn("net", net_amount()))
    return O.category_metrics(lines, t.categories)


def customer_discount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer net spread, discount and quantity profile over risk lines."""
    return O.customer_discount_profile(risk_lines(_t(spark, data_dir)))


def _lines_with_profile(t: OrderTables) -> DataFrame:
    risk = risk_lines(t)
    return O.lines_with_profile(risk, O.customer_discount_profile(risk))


def lines_with_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every risk line with its amounts and its customer's profile: the 12 risk features."""
    return _lines_with_profile(_t(spark, data_dir))


def line_discount_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount amount over net amount per risk line; null where it would be infinite."""
    lp = _lines_with_profile(_t(spark, data_dir))
    return lp.select("order_id", "line_no", safe_ratio("discount_amount", "total_amount").alias("discount_ratio"))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer counts, net spend statistics, dates, lifetime, gap and diversity."""
    return O.customer_features(history_lines(_t(spark, data_dir)))


def customer_category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and category: lines, spend, mean, dates, lifetime, frequency."""
    return O.customer_category_features(history_lines(_t(spark, data_dir)))


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency, monetary value and purchase rate per customer."""
    return O.rfm_metrics(history_lines(_t(spark, data_dir)))


def purchase_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since first and last purchase and purchases per day per customer."""
    return O.purchase_tenure(history_lines(_t(spark, data_dir)))


def customer_category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct purchased customer and category pairs."""
    return O.customer_category_pairs(history_lines(_t(spark, data_dir)))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """A category's share of the customer's net spend and lines."""
    return O.category_share(history_lines(_t(spark, data_dir)))


def min_purchase_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with at least three distinct orders."""
    return O.min_purchase_filter(history_lines(_t(spark, data_dir)))


def customer_category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's categories ranked by net spend."""
    return O.customer_category_ranking(O.customer_category_summary(history_lines(_t(spark, data_dir))))


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five customers with the largest gross spend."""
    return O.top_spenders(O.customer_spend(gross_lines(_t(spark, data_dir))))


def line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net and discount amounts of every distinct order line."""
    d = unique_details(_t(spark, data_dir)).withColumn("net", net_amount()).withColumn(
        "discount_amount", discount_amount())
    return O.line_amounts(d)


def order_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date parts of every order."""
    return O.order_date_parts(unique_headers(_t(spark, data_dir)))


def cyclic_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month of every order on the unit circle."""
    return O.cyclic_month(unique_headers(_t(spark, data_dir)))


def line_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of line discount and net amount over risk lines."""
    return O.line_quantiles(risk_lines(_t(spark, data_dir)))


def approx_line_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles of line discount and net amount."""
    return O.approx_line_quantiles(risk_lines(_t(spark, data_dir)))


def return_risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk lines with high discount and low net amount flagged as return risks."""
    return O.return_risk_labels(risk_lines(_t(spark, data_dir)))


def category_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-versus-rest targets for every purchased pair and every category."""
    t = _t(spark, data_dir)
    return O.category_targets(O.customer_category_pairs(history_lines(t)), O.category_ids(t.categories))


def category_onehot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One indicator column per category for every purchased pair."""
    t = _t(spark, data_dir)
    return O.category_onehot(O.customer_category_pairs(history_lines(t)), O.category_ids(t.categories))


def days_since_last_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between each history line and the customer's previous line."""
    return W.days_since_last_order(history_lines(_t(spark, data_dir)))


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer rolling mean of net amount over 7, 30, 90 and 180 lines."""
    return W.rolling_mean(history_lines(_t(spark, data_dir)))


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer rolling sample deviation of net amount over 7, 30, 90 and 180 lines."""
    return W.rolling_std(history_lines(_t(spark, data_dir)))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net amount 1, 3, 7 and 14 lines earlier."""
    return W.lag_features(history_lines(_t(spark, data_dir)))


def group_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's quartiles of net line amount on every line."""
    return W.group_percentiles(history_lines(_t(spark, data_dir)))


def rolling_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and deviation of net amount over the trailing 7, 30, 90 and 180 days."""
    return W.rolling_days(history_lines(_t(spark, data_dir)))


def latest_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last known value of each line feature per customer."""
    return W.latest_per_customer(history_lines(_t(spark, data_dir)))


def _matrix(t: OrderTables) -> DataFrame:
    # Four feature sets start from these lines: written once, narrow, instead of joined four times.
    hist = history_lines(t).select("customer_id", "category_id", "order_id", "line_no", "order_date", "net").checkpoint()
    return W.category_feature_matrix(O.customer_category_pairs(hist), O.customer_features(hist),
                                     O.customer_category_features(hist), W.latest_per_customer(hist))


def category_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 features of every purchased customer-category pair."""
    return _matrix(_t(spark, data_dir))


def _spend(t: OrderTables) -> DataFrame:
    return O.customer_spend(gross_lines(t))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend features standardised with mean and population deviation."""
    s = _spend(_t(spark, data_dir))
    return P.StandardScale.fit(s, SPEND_FEATURES).transform(s, suffix="_scaled", keep=["customer_id"])


def inverse_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised spend features mapped back to their original units."""
    s = _spend(_t(spark, data_dir))
    sc = P.StandardScale.fit(s, SPEND_FEATURES)
    scaled = sc.transform(s, keep=["customer_id"])
    return sc.inverse(scaled, keep=["customer_id"])


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend features rescaled to [0, 1]."""
    s = _spend(_t(spark, data_dir))
    return P.minmax_scale(s, SPEND_FEATURES, keep=["customer_id"])


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend features centred on the median and divided by the interquartile range."""
    s = _spend(_t(spark, data_dir))
    return P.robust_scale(s, SPEND_FEATURES, keep=["customer_id"])


CUSTOMER_NUMERIC = ["total_orders", "total_spent", "avg_order_value", "std_order_value", "unique_categories",
                    "customer_lifetime", "avg_days_between_orders", "category_diversity"]
CUSTOMER_COLUMNS = ["customer_id", "total_orders", "total_spent", "avg_order_value", "std_order_value",
                    "first_order_date", "last_order_date", "unique_categories", "customer_lifetime",
                    "avg_days_between_orders", "category_diversity"]


def _cf(spark, data_dir) -> DataFrame:
    return O.customer_features(history_lines(_t(spark, data_dir))).withColumn(
        "customer_lifetime", F.col("customer_lifetime").cast("double"))


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features with numeric gaps filled by the column mean."""
    return P.impute(_cf(spark, data_dir), CUSTOMER_NUMERIC, "mean").select(*CUSTOMER_COLUMNS)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features with numeric gaps filled by the column median."""
    return P.impute(_cf(spark, data_dir), CUSTOMER_NUMERIC, "median").select(*CUSTOMER_COLUMNS)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features with every gap, dates included, filled by the most frequent value."""
    return P.impute(_cf(spark, data_dir), CUSTOMER_COLUMNS[1:], "mode").select(*CUSTOMER_COLUMNS)


def impute_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features with numeric gaps filled by zero."""
    return P.impute(_cf(spark, data_dir), CUSTOMER_NUMERIC, "zero").select(*CUSTOMER_COLUMNS)


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose features have no missing value."""
    return P.impute(_cf(spark, data_dir), CUSTOMER_COLUMNS, "drop").select(*CUSTOMER_COLUMNS)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's country as its index in the sorted list of countries."""
    t = _t(spark, data_dir)
    return P.label_encode(t.customers, "country", "country_index", keep=["customer_id"])
