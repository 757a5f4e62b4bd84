"""Reference SQL (DuckDB dialect) for the order jobs, used by the tests as a second opinion.

Each constant is a complete query over the raw tables registered as views under
their own names.  They restate the job definitions in plain SQL, independent of the
Spark plans.
"""

_LINES = """
d AS (SELECT DISTINCT * FROM order_details),
h AS (SELECT DISTINCT * FROM order_headers),
spend AS (
  SELECT d.order_id, d.line_no, d.product_id, d.unit_price, d.quantity,
         CAST(d.discount AS DOUBLE) AS discount, h.customer_id, c.company_name, h.order_date,
         CAST(d.unit_price * d.quantity AS DOUBLE) * (1.0 - CAST(d.discount AS DOUBLE)) AS net,
         d.unit_price * d.quantity AS gross,
         CAST(d.unit_price * d.quantity AS DOUBLE) * CAST(d.discount AS DOUBLE) AS discount_amount
  FROM d JOIN h ON d.order_id = h.order_id JOIN customers c ON h.customer_id = c.customer_id),
risk AS (SELECT s.*, p.category_id FROM spend s JOIN products p ON s.product_id = p.product_id),
hist AS (SELECT r.*, k.category_name FROM risk r JOIN categories k ON r.category_id = k.category_id)
"""

_SEQ = "PARTITION BY customer_id ORDER BY order_date NULLS FIRST, order_id, line_no"

ORDER_HISTORY_SQL = "WITH " + _LINES + """
SELECT customer_id, company_name, order_id, line_no, order_date, category_id, category_name, net AS total_amount
FROM hist"""

REJECTED_ORDER_LINES_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_details),
h AS (SELECT DISTINCT order_id, customer_id FROM order_headers),
judged AS (
  SELECT d.order_id, d.line_no, d.product_id, h.customer_id,
         CASE WHEN h.order_id IS NULL THEN 'missing_order'
              WHEN NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = h.customer_id) THEN 'missing_customer'
              WHEN p.product_id IS NULL THEN 'missing_product'
              WHEN NOT EXISTS (SELECT 1 FROM categories k WHERE k.category_id = p.category_id) THEN 'missing_category'
         END AS reason,
         CAST(d.unit_price * d.quantity AS DOUBLE) * (1.0 - CAST(d.discount AS DOUBLE)) AS total_amount
  FROM d LEFT JOIN h ON d.order_id = h.order_id LEFT JOIN products p ON d.product_id = p.product_id)
SELECT * FROM judged WHERE reason IS NOT NULL"""

ORDER_LINES_SQL = "WITH " + _LINES + """
SELECT order_id, line_no, product_id, unit_price, quantity, discount, customer_id, order_date, category_id,
       company_name
FROM risk"""

_CUSTOMER_SPEND = """
cs AS (SELECT customer_id, count(*) AS total_orders, CAST(sum(gross) AS DOUBLE) AS total_spent
       FROM spend GROUP BY customer_id),
spend_totals AS (SELECT customer_id, total_orders, total_spent, total_spent / total_orders AS avg_order_value FROM cs)
"""

CUSTOMER_SPEND_SQL = "WITH " + _LINES + "," + _CUSTOMER_SPEND + """
SELECT customer_id, total_orders, total_spent, avg_order_value FROM spend_totals"""

COHORT_RETENTION_SQL = "WITH " + _LINES + """,
bought AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(net) AS net
           FROM spend WHERE order_date IS NOT NULL GROUP BY ALL),
cohorts AS (SELECT customer_id, min(month) AS cohort FROM bought GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS customers FROM cohorts GROUP BY cohort),
months AS (SELECT s.cohort, s.customers, CAST(m.month AS DATE) AS month
           FROM sizes s, (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM bought) m
           WHERE m.month >= s.cohort)
SELECT m.cohort, CAST(date_diff('month', m.cohort, m.month) AS INTEGER) AS months_since, m.customers,
       count(b.customer_id) AS active_customers, count(b.customer_id) / m.customers AS retention,
       coalesce(sum(b.net), 0) AS net_spend
FROM months m LEFT JOIN (SELECT * FROM bought JOIN cohorts USING (customer_id)) b ON b.cohort = m.cohort AND b.month = m.month
GROUP BY m.cohort, m.month, m.customers"""

PRODUCT_RECOMMENDATIONS_SQL = "WITH " + _LINES + """,
bought AS (SELECT DISTINCT customer_id, product_id FROM risk),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
alike AS (SELECT a.product_id AS a, b.product_id AS b, count(*) AS n
          FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY ALL),
kin AS (SELECT a, b, alike.n / sqrt(CAST(x.n AS DOUBLE) * y.n) AS similarity
            FROM alike JOIN buyers x ON x.product_id = a JOIN buyers y ON y.product_id = b),
scores AS (SELECT o.customer_id, s.b AS product_id, round(sum(s.similarity), 6) AS score
           FROM bought o JOIN kin s ON o.product_id = s.a GROUP BY ALL),
fresh AS (SELECT s.* FROM scores s JOIN (SELECT DISTINCT product_id FROM products WHERE discontinued = 0) USING (product_id)
         ANTI JOIN bought USING (customer_id, product_id) WHERE score > 0)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INT) AS position,
       product_id, score
FROM fresh QUALIFY position <= 10"""

_RECENT = """
mx AS (SELECT max(order_date) AS max_date FROM order_headers),
recent AS (SELECT DISTINCT o.customer_id FROM order_headers o, mx
           WHERE o.order_date > CAST(mx.max_date - INTERVAL 6 MONTH AS DATE)),
label AS (SELECT c.customer_id, CAST(CASE WHEN r.customer_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS will_order_again
          FROM customers c LEFT JOIN recent r ON c.customer_id = r.customer_id)
"""

RECENT_ORDER_LABEL_SQL = "WITH " + _RECENT + "SELECT customer_id, will_order_again FROM label"

REORDER_DATASET_SQL = "WITH " + _LINES + "," + _CUSTOMER_SPEND + "," + _RECENT + """
SELECT s.customer_id, s.total_orders, s.total_spent, s.avg_order_value, l.will_order_again
FROM spend_totals s JOIN label l ON s.customer_id = l.customer_id"""

CUSTOMER_CATEGORY_SUMMARY_SQL = "WITH " + _LINES + """
SELECT customer_id, max(company_name) AS company_name, category_id, max(category_name) AS category_name,
       count(DISTINCT order_id) AS order_count, sum(net) AS total_amount, max(order_date) AS last_order_date
FROM hist GROUP BY customer_id, category_id"""

CATEGORY_METRICS_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_details), h AS (SELECT DISTINCT * FROM order_headers),
l AS (SELECT d.order_id, h.customer_id, p.category_id,
             CAST(d.unit_price * d.quantity AS DOUBLE) * (1.0 - CAST(d.discount AS DOUBLE)) AS net
      FROM d JOIN h ON d.order_id = h.order_id JOIN products p ON d.product_id = p.product_id)
SELECT l.category_id, k.category_name, count(DISTINCT l.customer_id) AS unique_customers,
       count(DISTINCT l.order_id) AS total_orders, sum(l.net) AS total_revenue, avg(l.net) AS avg_order_value
FROM l JOIN categories k ON l.category_id = k.category_id
GROUP BY l.category_id, k.category_name"""

_PROFILE = """
profile AS (
  SELECT customer_id, avg(net) AS avg_order_amount, stddev_samp(net) AS std_order_amount, sum(net) AS total_spent,
         avg(discount) AS avg_discount, max(discount) AS max_discount, avg(quantity) AS avg_quantity,
         CAST(sum(quantity) AS BIGINT) AS total_quantity
  FROM risk GROUP BY customer_id)
"""

CUSTOMER_DISCOUNT_PROFILE_SQL = "WITH " + _LINES + "," + _PROFILE + "SELECT * FROM profile"

_LWP = """
lwp AS (
  SELECT r.order_id, r.line_no, r.customer_id, CAST(r.unit_price AS DOUBLE) AS unit_price, r.quantity, r.discount,
         r.net AS total_amount, r.discount_amount, p.avg_order_amount, p.std_order_amount, p.total_spent,
         p.avg_discount, p.max_discount, p.avg_quantity, p.total_quantity
  FROM risk r LEFT JOIN profile p ON r.customer_id = p.customer_id)
"""

LINES_WITH_PROFILE_SQL = "WITH " + _LINES + "," + _PROFILE + "," + _LWP + "SELECT * FROM lwp"

LINE_DISCOUNT_RATIO_SQL = "WITH " + _LINES + "," + _PROFILE + "," + _LWP + """
SELECT order_id, line_no, CASE WHEN total_amount <> 0 THEN discount_amount / total_amount END AS discount_ratio
FROM lwp"""

_CUSTOMER_FEATURES = """
cf0 AS (SELECT customer_id, count(*) AS total_orders, sum(net) AS total_spent, avg(net) AS avg_order_value,
               stddev_samp(net) AS std_order_value, min(order_date) AS first_order_date,
               max(order_date) AS last_order_date, count(DISTINCT category_id) AS unique_categories
        FROM hist GROUP BY customer_id),
cf AS (SELECT customer_id, total_orders, total_spent, avg_order_value, std_order_value, first_order_date,
              last_order_date, unique_categories,
              CAST(last_order_date - first_order_date AS INTEGER) AS customer_lifetime,
              CAST(last_order_date - first_order_date AS DOUBLE) / total_orders AS avg_days_between_orders,
              CAST(unique_categories AS DOUBLE) / total_orders AS category_diversity
       FROM cf0)
"""

CUSTOMER_FEATURES_SQL = "WITH " + _LINES + "," + _CUSTOMER_FEATURES + "SELECT * FROM cf"

_PAIR_FEATURES = """
pf AS (SELECT customer_id, category_id, count(*) AS category_orders, sum(net) AS category_spent,
              avg(net) AS avg_category_order, min(order_date) AS first_category_order,
              max(order_date) AS last_category_order,
              CAST(max(order_date) - min(order_date) AS INTEGER) AS category_lifetime,
              CAST(max(order_date) - min(order_date) AS DOUBLE) / count(*) AS category_order_frequency
       FROM hist GROUP BY customer_id, category_id)
"""

CUSTOMER_CATEGORY_FEATURES_SQL = "WITH " + _LINES + "," + _PAIR_FEATURES + "SELECT * FROM pf"

RFM_METRICS_SQL = "WITH " + _LINES + """,
as_of_t AS (SELECT max(order_date) AS as_of FROM hist)
SELECT customer_id, CAST(as_of - max(order_date) AS INTEGER) AS recency, count(*) AS frequency,
       sum(net) AS monetary, sum(net) / count(*) AS avg_order_value,
       CASE WHEN as_of - min(order_date) <> 0 THEN count(*) / CAST(as_of - min(order_date) AS DOUBLE) END AS purchase_rate
FROM hist, as_of_t GROUP BY customer_id, as_of"""

PURCHASE_TENURE_SQL = "WITH " + _LINES + """,
as_of_t AS (SELECT max(order_date) AS as_of FROM hist)
SELECT customer_id, CAST(as_of - min(order_date) AS INTEGER) AS days_since_first,
       CAST(as_of - max(order_date) AS INTEGER) AS days_since_last,
       CASE WHEN as_of - min(order_date) <> 0 THEN count(*) / CAST(as_of - min(order_date) AS DOUBLE) END AS purchases_per_day
FROM hist, as_of_t GROUP BY customer_id, as_of"""

CUSTOMER_CATEGORY_PAIRS_SQL = "WITH " + _LINES + "SELECT DISTINCT customer_id, category_id FROM hist"

CATEGORY_SHARE_SQL = "WITH " + _LINES + """,
p AS (SELECT customer_id, category_id, sum(net) AS s, count(*) AS n FROM hist GROUP BY customer_id, category_id),
c AS (SELECT customer_id, sum(net) AS s, count(*) AS n FROM hist GROUP BY customer_id)
SELECT p.customer_id, p.category_id, CASE WHEN c.s <> 0 THEN p.s / c.s END AS spend_share,
       CAST(p.n AS DOUBLE) / c.n AS purchase_share
FROM p JOIN c ON p.customer_id = c.customer_id"""

MIN_PURCHASE_FILTER_SQL = "WITH " + _LINES + """
SELECT customer_id, count(DISTINCT order_id) AS distinct_orders FROM hist GROUP BY customer_id
HAVING count(DISTINCT order_id) >= 3"""

CUSTOMER_CATEGORY_RANKING_SQL = "WITH " + _LINES + """,
s AS (SELECT customer_id, category_id, max(category_name) AS category_name, sum(net) AS total_amount
      FROM hist GROUP BY customer_id, category_id)
SELECT customer_id, category_id, category_name, total_amount,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY total_amount DESC, category_name, category_id) AS INTEGER) AS position
FROM s"""

TOP_SPENDERS_SQL = "WITH " + _LINES + "," + _CUSTOMER_SPEND + """
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id) AS INTEGER) AS spend_rank, customer_id, total_spent
FROM spend_totals ORDER BY total_spent DESC, customer_id LIMIT 5"""

LINE_AMOUNTS_SQL = """
SELECT DISTINCT order_id, line_no,
       CAST(unit_price * quantity AS DOUBLE) * (1.0 - CAST(discount AS DOUBLE)) AS total_amount,
       CAST(unit_price * quantity AS DOUBLE) * CAST(discount AS DOUBLE) AS discount_amount
FROM order_details"""

ORDER_DATE_PARTS_SQL = """
SELECT DISTINCT order_id, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(day(order_date) AS INTEGER) AS order_day, CAST(isodow(order_date) - 1 AS INTEGER) AS order_dayofweek,
       CAST(quarter(order_date) AS INTEGER) AS order_quarter
FROM order_headers"""

CYCLIC_MONTH_SQL = """
SELECT DISTINCT order_id, sin(2 * pi() * month(order_date) / 12.0) AS month_sin,
       cos(2 * pi() * month(order_date) / 12.0) AS month_cos
FROM order_headers"""

LINE_QUANTILES_SQL = "WITH " + _LINES + """,
q AS (SELECT quantile_cont(discount, [0.25, 0.5, 0.75]) AS qd, quantile_cont(net, [0.25, 0.5, 0.75]) AS qa FROM risk)
SELECT 'discount' AS column_name, CAST(0.25 AS DOUBLE) AS p, qd[1] AS value FROM q UNION ALL
SELECT 'discount', CAST(0.5 AS DOUBLE), qd[2] FROM q UNION ALL SELECT 'discount', CAST(0.75 AS DOUBLE), qd[3] FROM q
UNION ALL SELECT 'total_amount', CAST(0.25 AS DOUBLE), qa[1] FROM q UNION ALL
SELECT 'total_amount', CAST(0.5 AS DOUBLE), qa[2] FROM q UNION ALL SELECT 'total_amount', CAST(0.75 AS DOUBLE), qa[3] FROM q"""

RETURN_RISK_LABELS_SQL = "WITH " + _LINES + """,
q AS (SELECT quantile_cont(discount, 0.75) AS qd, quantile_cont(net, 0.25) AS qa FROM risk)
SELECT order_id, line_no, discount, net AS total_amount,
       CAST(CASE WHEN discount > qd AND net < qa THEN 1 ELSE 0 END AS INTEGER) AS return_risk
FROM risk, q"""

CATEGORY_TARGETS_SQL = "WITH " + _LINES + """,
pairs AS (SELECT DISTINCT customer_id, category_id FROM hist)
SELECT p.customer_id, p.category_id, k.category_id AS target_category_id,
       CAST(CASE WHEN p.category_id = k.category_id THEN 1 ELSE 0 END AS INTEGER) AS target
FROM pairs p, categories k"""

CATEGORY_ONEHOT_SQL = "WITH " + _LINES + """,
pairs AS (SELECT DISTINCT customer_id, category_id FROM hist)
SELECT customer_id, category_id,
  CAST(category_id = 1 AS INTEGER) AS category_1, CAST(category_id = 2 AS INTEGER) AS category_2,
  CAST(category_id = 3 AS INTEGER) AS category_3, CAST(category_id = 4 AS INTEGER) AS category_4,
  CAST(category_id = 5 AS INTEGER) AS category_5, CAST(category_id = 6 AS INTEGER) AS category_6,
  CAST(category_id = 7 AS INTEGER) AS category_7, CAST(category_id = 8 AS INTEGER) AS category_8
FROM pairs"""

DAYS_SINCE_LAST_ORDER_SQL = "WITH " + _LINES + f"""
SELECT order_id, line_no, customer_id, order_date,
       CAST(order_date - lag(order_date) OVER ({_SEQ}) AS INTEGER) AS days_since_last_order
FROM hist"""

ROLLING_MEAN_SQL = "WITH " + _LINES + f"""
SELECT order_id, line_no, customer_id,
  avg(net) OVER ({_SEQ} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS total_amount_rolling_mean_7,
  avg(net) OVER ({_SEQ} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS total_amount_rolling_mean_30,
  avg(net) OVER ({_SEQ} ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS total_amount_rolling_mean_90,
  avg(net) OVER ({_SEQ} ROWS BETWEEN 179 PRECEDING AND CURRENT ROW) AS total_amount_rolling_mean_180
FROM hist"""

ROLLING_STD_SQL = "WITH " + _LINES + f"""
SELECT order_id, line_no, customer_id,
  stddev_samp(net) OVER ({_SEQ} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS total_amount_rolling_std_7,
  stddev_samp(net) OVER ({_SEQ} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS total_amount_rolling_std_30,
  stddev_samp(net) OVER ({_SEQ} ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS total_amount_rolling_std_90,
  stddev_samp(net) OVER ({_SEQ} ROWS BETWEEN 179 PRECEDING AND CURRENT ROW) AS total_amount_rolling_std_180
FROM hist"""

LAG_FEATURES_SQL = "WITH " + _LINES + f"""
SELECT order_id, line_no, customer_id,
  lag(net, 1) OVER ({_SEQ}) AS total_amount_lag_1, lag(net, 3) OVER ({_SEQ}) AS total_amount_lag_3,
  lag(net, 7) OVER ({_SEQ}) AS total_amount_lag_7, lag(net, 14) OVER ({_SEQ}) AS total_amount_lag_14
FROM hist"""

GROUP_PERCENTILES_SQL = "WITH " + _LINES + """,
q AS (SELECT customer_id, quantile_cont(net, 0.25) AS q25, quantile_cont(net, 0.5) AS q50,
             quantile_cont(net, 0.75) AS q75 FROM hist GROUP BY customer_id)
SELECT h.order_id, h.line_no, h.customer_id, q.q25 AS total_amount_percentile_25,
       q.q50 AS total_amount_percentile_50, q.q75 AS total_amount_percentile_75
FROM hist h JOIN q ON h.customer_id = q.customer_id"""

_RD = "PARTITION BY customer_id ORDER BY order_date RANGE BETWEEN INTERVAL {n} DAYS PRECEDING AND CURRENT ROW"

ROLLING_DAYS_SQL = "WITH " + _LINES + ", dated AS (SELECT * FROM hist WHERE order_date IS NOT NULL)\n" + \
    "SELECT order_id, line_no, " + ", ".join(
        [f"avg(net) OVER ({_RD.format(n=n - 1)}) AS mean_{n}d" for n in (7, 30, 90, 180)] +
        [f"stddev_samp(net) OVER ({_RD.format(n=n - 1)}) AS std_{n}d" for n in (7, 30, 90, 180)]) + \
    " FROM dated UNION ALL SELECT order_id, line_no, " + ", ".join(
        ["CAST(NULL AS DOUBLE)"] * 8) + " FROM hist WHERE order_date IS NULL"

_LATEST = f"""
seq AS (SELECT customer_id, order_id, line_no, net AS total_amount,
               CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
               CAST(day(order_date) AS INTEGER) AS order_day, CAST(isodow(order_date) - 1 AS INTEGER) AS order_dayofweek,
               CAST(quarter(order_date) AS INTEGER) AS order_quarter,
               CAST(order_date - lag(order_date) OVER ({_SEQ}) AS INTEGER) AS days_since_last_order,
               row_number() OVER ({_SEQ}) AS rn
        FROM hist),
latest AS (SELECT customer_id,
  arg_max(total_amount, rn) FILTER (WHERE total_amount IS NOT NULL) AS total_amount,
  arg_max(order_year, rn) FILTER (WHERE order_year IS NOT NULL) AS order_year,
  arg_max(order_month, rn) FILTER (WHERE order_month IS NOT NULL) AS order_month,
  arg_max(order_day, rn) FILTER (WHERE order_day IS NOT NULL) AS order_day,
  arg_max(order_dayofweek, rn) FILTER (WHERE order_dayofweek IS NOT NULL) AS order_dayofweek,
  arg_max(order_quarter, rn) FILTER (WHERE order_quarter IS NOT NULL) AS order_quarter,
  arg_max(days_since_last_order, rn) FILTER (WHERE days_since_last_order IS NOT NULL) AS days_since_last_order
  FROM seq GROUP BY customer_id)
"""

LATEST_PER_CUSTOMER_SQL = "WITH " + _LINES + "," + _LATEST + "SELECT * FROM latest"

CATEGORY_FEATURE_MATRIX_SQL = "WITH " + _LINES + "," + _CUSTOMER_FEATURES + "," + _PAIR_FEATURES + "," + _LATEST + """,
pairs AS (SELECT DISTINCT customer_id, category_id FROM hist)
SELECT p.customer_id, p.category_id, cf.total_orders, cf.total_spent, cf.avg_order_value, cf.std_order_value,
       cf.customer_lifetime, cf.avg_days_between_orders, cf.unique_categories, cf.category_diversity,
       pf.category_orders, pf.category_spent, pf.avg_category_order, pf.category_lifetime, pf.category_order_frequency,
       l.total_amount, l.order_year, l.order_month, l.order_day, l.order_dayofweek, l.order_quarter,
       l.days_since_last_order
FROM pairs p LEFT JOIN cf ON p.customer_id = cf.customer_id
LEFT JOIN pf ON p.customer_id = pf.customer_id AND p.category_id = pf.category_id
LEFT JOIN latest l ON p.customer_id = l.customer_id"""

_SCALE_STATS = """
st AS (SELECT avg(total_orders) AS m1, stddev_pop(total_orders) AS s1, avg(total_spent) AS m2,
              stddev_pop(total_spent) AS s2, avg(avg_order_value) AS m3, stddev_pop(avg_order_value) AS s3
       FROM spend_totals)
"""

STANDARD_SCALE_SQL = "WITH " + _LINES + "," + _CUSTOMER_SPEND + "," + _SCALE_STATS + """
SELECT customer_id, (total_orders - m1) / CASE WHEN s1 = 0 THEN 1 ELSE s1 END AS total_orders_scaled,
       (total_spent - m2) / CASE WHEN s2 = 0 THEN 1 ELSE s2 END AS total_spent_scaled,
       (avg_order_value - m3) / CASE WHEN s3 = 0 THEN 1 ELSE s3 END AS avg_order_value_scaled
FROM spend_totals, st"""

INVERSE_SCALE_SQL = "WITH " + _LINES + "," + _CUSTOMER_SPEND + """
SELECT customer_id, CAST(total_orders AS DOUBLE) AS total_orders, total_spent, avg_order_value FROM spend_totals"""

MINMAX_SCALE_SQL = "WITH " + _LINES + "," + _CUSTOMER_SPEND + """,
st AS (SELECT min(total_orders) AS a1, max(total_orders) AS b1, min(total_spent) AS a2, max(total_spent) AS b2,
              min(avg_order_value) AS a3, max(avg_order_value) AS b3 FROM spend_totals)
SELECT customer_id,
  CASE WHEN b1 = a1 THEN 0.0 ELSE (total_orders - a1) / CAST(b1 - a1 AS DOUBLE) END AS total_orders_scaled,
  CASE WHEN b2 = a2 THEN 0.0 ELSE (total_spent - a2) / (b2 - a2) END AS total_spent_scaled,
  CASE WHEN b3 = a3 THEN 0.0 ELSE (avg_order_value - a3) / (b3 - a3) END AS avg_order_value_scaled
FROM spend_totals, st"""

ROBUST_SCALE_SQL = "WITH " + _LINES + "," + _CUSTOMER_SPEND + """,
st AS (SELECT quantile_cont(total_orders, [0.25, 0.5, 0.75]) AS q1, quantile_cont(total_spent, [0.25, 0.5, 0.75]) AS q2,
              quantile_cont(avg_order_value, [0.25, 0.5, 0.75]) AS q3 FROM spend_totals)
SELECT customer_id,
  (total_orders - q1[2]) / CASE WHEN q1[3] - q1[1] = 0 THEN 1 ELSE q1[3] - q1[1] END AS total_orders_scaled,
  (total_spent - q2[2]) / CASE WHEN q2[3] - q2[1] = 0 THEN 1 ELSE q2[3] - q2[1] END AS total_spent_scaled,
  (avg_order_value - q3[2]) / CASE WHEN q3[3] - q3[1] = 0 THEN 1 ELSE q3[3] - q3[1] END AS avg_order_value_scaled
FROM spend_totals, st"""

_NUMERIC = ["total_orders", "total_spent", "avg_order_value", "std_order_value", "unique_categories",
            "customer_lifetime", "avg_days_between_orders", "category_diversity"]


def _imputed(fill: str) -> str:
    cols = []
    for c in ["total_orders", "total_spent", "avg_order_value", "std_order_value", "first_order_date",
              "last_order_date", "unique_categories", "customer_lifetime", "avg_days_between_orders",
              "category_diversity"]:
        if c in _NUMERIC:
            cast = "DOUBLE" if c not in ("total_orders", "unique_categories") else "BIGINT"
            src = f"CAST({c} AS DOUBLE)" if c == "customer_lifetime" else c
            cols.append(f"CAST(coalesce({src}, {fill.format(c=src)}) AS {cast}) AS {c}")
        else:
            cols.append(c)
    return "SELECT customer_id, " + ", ".join(cols) + " FROM cf"


IMPUTE_MEAN_SQL = "WITH " + _LINES + "," + _CUSTOMER_FEATURES + _imputed("(SELECT avg({c}) FROM cf)")
IMPUTE_MEDIAN_SQL = "WITH " + _LINES + "," + _CUSTOMER_FEATURES + _imputed("(SELECT quantile_cont({c}, 0.5) FROM cf)")
IMPUTE_ZERO_SQL = "WITH " + _LINES + "," + _CUSTOMER_FEATURES + _imputed("0")


def _mode_of(c: str) -> str:
    return (f"(SELECT v FROM (SELECT {c} AS v, count(*) AS n FROM cf WHERE {c} IS NOT NULL GROUP BY {c}) "
            f"ORDER BY n DESC, v LIMIT 1)")


IMPUTE_MODE_SQL = "WITH " + _LINES + "," + _CUSTOMER_FEATURES + "SELECT customer_id, " + ", ".join(
    [f"coalesce({c}, {_mode_of(c)}) AS {c}" for c in
     ["total_orders", "total_spent", "avg_order_value", "std_order_value", "first_order_date", "last_order_date",
      "unique_categories"]] +
    [f"CAST(coalesce(customer_lifetime, {_mode_of('customer_lifetime')}) AS DOUBLE) AS customer_lifetime"] +
    [f"coalesce({c}, {_mode_of(c)}) AS {c}" for c in ["avg_days_between_orders", "category_diversity"]]) + " FROM cf"

DROP_MISSING_SQL = "WITH " + _LINES + "," + _CUSTOMER_FEATURES + """
SELECT customer_id, total_orders, total_spent, avg_order_value, std_order_value, first_order_date, last_order_date,
       unique_categories, CAST(customer_lifetime AS DOUBLE) AS customer_lifetime, avg_days_between_orders,
       category_diversity
FROM cf WHERE std_order_value IS NOT NULL AND first_order_date IS NOT NULL AND last_order_date IS NOT NULL
  AND customer_lifetime IS NOT NULL AND avg_days_between_orders IS NOT NULL AND total_spent IS NOT NULL
  AND avg_order_value IS NOT NULL AND category_diversity IS NOT NULL"""

LABEL_ENCODE_SQL = """
WITH v AS (SELECT DISTINCT country FROM customers WHERE country IS NOT NULL),
idx AS (SELECT country, CAST(row_number() OVER (ORDER BY country) - 1 AS INTEGER) AS country_index FROM v)
SELECT c.customer_id, c.country, idx.country_index FROM customers c LEFT JOIN idx ON c.country = idx.country"""
