"""Reference SQL (DuckDB dialect) for the applicant, candidate and house-sale jobs."""

_H = "CAST(('0x' || substr(md5('42:' || CAST({id} AS VARCHAR)), 1, 15)) AS BIGINT)"

CREDIT_RULE_LABELS_SQL = """
SELECT application_id,
  CAST(CASE WHEN credit_score > 650 AND income > 5 AND has_default = 0 THEN 1 ELSE 0 END AS INTEGER) AS approved,
  CAST(CASE WHEN income < 6 AND debt > 70 THEN 1 ELSE 0 END AS INTEGER) AS risky
FROM credit_applications"""

EXAM_PASS_LABELS_SQL = """
SELECT candidate_id, (4 * mid_score + 6 * final_score) / 10.0 AS weighted_score,
       CAST(CASE WHEN (4 * mid_score + 6 * final_score) >= 500 THEN 1 ELSE 0 END AS INTEGER) AS passed
FROM candidates"""

NEURON_SCORE_SQL = """
SELECT candidate_id, z, 1 / (1 + exp(-z)) AS score
FROM (SELECT candidate_id, CAST(0.4 * mid_score + 0.6 * final_score - 20.0 AS DOUBLE) AS z FROM candidates)"""

_EXAM = """
ex AS (SELECT school, hired AS y, 1 / (1 + exp(-(((4 * mid_score + 6 * final_score) / 10.0) - 50) / 10)) AS p
       FROM candidates WHERE hired IS NOT NULL),
sc AS (SELECT school, y, p, CASE WHEN p >= 0.5 THEN 1 ELSE 0 END AS pred FROM ex)
"""

CLASSIFIER_ACCURACY_SQL = "WITH " + _EXAM + """
SELECT school, count(*) AS rows, avg(CASE WHEN y = pred THEN 1.0 ELSE 0.0 END) AS accuracy FROM sc GROUP BY school"""

MODEL_LOSS_SQL = "WITH " + _EXAM + """,
c AS (SELECT school, y, p, least(greatest(p, 1e-7), 1 - 1e-7) AS pc FROM sc)
SELECT school, avg(-(y * ln(pc) + (1 - y) * ln(1 - pc))) AS log_loss, avg((y - p) * (y - p)) AS squared_error
FROM c GROUP BY school"""

CONFUSION_MATRIX_SQL = "WITH " + _EXAM + """,
g AS (SELECT DISTINCT school FROM sc),
cells AS (SELECT g.school, a.actual, b.predicted FROM g, (VALUES (0), (1)) a(actual), (VALUES (0), (1)) b(predicted))
SELECT cells.school, CAST(cells.actual AS INTEGER) AS actual, CAST(cells.predicted AS INTEGER) AS predicted,
       CAST(count(sc.y) AS BIGINT) AS n
FROM cells LEFT JOIN sc ON sc.school = cells.school AND sc.y = cells.actual AND sc.pred = cells.predicted
GROUP BY cells.school, cells.actual, cells.predicted"""

CLASSIFICATION_REPORT_SQL = "WITH " + _EXAM + """,
c AS (SELECT school, count(*) FILTER (WHERE y = 1 AND pred = 1) AS tp, count(*) FILTER (WHERE y = 0 AND pred = 1) AS fp,
             count(*) FILTER (WHERE y = 1 AND pred = 0) AS fn, count(*) FILTER (WHERE y = 0 AND pred = 0) AS tn
      FROM sc GROUP BY school),
m AS (SELECT school, tp, fp, fn, tn, tp + fp + fn + tn AS n,
        coalesce(tn / nullif(CAST(tn + fn AS DOUBLE), 0), 0) AS p0, coalesce(tn / nullif(CAST(tn + fp AS DOUBLE), 0), 0) AS r0,
        coalesce(tp / nullif(CAST(tp + fp AS DOUBLE), 0), 0) AS p1, coalesce(tp / nullif(CAST(tp + fn AS DOUBLE), 0), 0) AS r1
      FROM c),
f AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1,
             tn + fp AS s0, tp + fn AS s1 FROM m)
SELECT school, '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1_score, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT school, '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT school, 'accuracy', NULL, NULL, (tp + tn) / CAST(n AS DOUBLE), n FROM f
UNION ALL SELECT school, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT school, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1 * s1) / n, n FROM f"""

CLASS_BALANCE_SQL = "WITH " + _EXAM + """
SELECT school, count(*) AS samples, count(*) FILTER (WHERE y = 1) AS positives,
       count(*) FILTER (WHERE pred = 1) AS predicted_positives,
       count(*) FILTER (WHERE y = 1) / CAST(count(*) AS DOUBLE) AS positive_share
FROM sc GROUP BY school"""

_CURVE = """
d AS (SELECT school, p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM sc GROUP BY school, p),
cum AS (SELECT school, p, pos, neg,
               sum(pos) OVER (PARTITION BY school ORDER BY p DESC) AS tp,
               sum(neg) OVER (PARTITION BY school ORDER BY p DESC) AS fp,
               sum(pos) OVER (PARTITION BY school) AS tot_p, sum(neg) OVER (PARTITION BY school) AS tot_n
        FROM d)
"""

ROC_CURVE_SQL = "WITH " + _EXAM + "," + _CURVE + """
SELECT school, p AS threshold, CASE WHEN tot_n > 0 THEN fp / CAST(tot_n AS DOUBLE) END AS fpr,
       CASE WHEN tot_p > 0 THEN tp / CAST(tot_p AS DOUBLE) END AS tpr FROM cum
UNION ALL SELECT DISTINCT school, CAST(NULL AS DOUBLE), 0.0, 0.0 FROM sc"""

ROC_AUC_SQL = "WITH " + _EXAM + "," + _CURVE + """
SELECT school, CASE WHEN max(tot_p) > 0 AND max(tot_n) > 0
       THEN sum(neg * ((tp - pos) + 0.5 * pos)) / (CAST(max(tot_p) AS DOUBLE) * max(tot_n)) END AS auc
FROM cum GROUP BY school"""

PR_CURVE_SQL = "WITH " + _EXAM + "," + _CURVE + """
SELECT school, p AS threshold, tp / CAST(tp + fp AS DOUBLE) AS precision,
       CASE WHEN tot_p > 0 THEN tp / CAST(tot_p AS DOUBLE) END AS recall FROM cum
UNION ALL SELECT DISTINCT school, CAST(NULL AS DOUBLE), 1.0, 0.0 FROM sc"""

CONFIDENT_PREDICTIONS_SQL = """
WITH e AS (SELECT candidate_id, 1 / (1 + exp(-(((4 * mid_score + 6 * final_score) / 10.0) - 50) / 10)) AS p FROM candidates)
SELECT candidate_id, p, CAST(CASE WHEN p >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS predicted, greatest(p, 1 - p) AS confidence
FROM e WHERE greatest(p, 1 - p) >= 0.8"""

REGRESSION_ERROR_SQL = """
WITH r AS (SELECT price - (2500.0 * area + 40000.0 * rooms) AS r FROM house_sales)
SELECT count(*) AS rows, sqrt(avg(r * r)) AS rmse, avg(r) AS mean_residual FROM r"""

R2_SCORE_SQL = """
WITH s AS (SELECT price, price - (2500.0 * area + 40000.0 * rooms) AS r, avg(price) OVER () AS m FROM house_sales)
SELECT count(*) AS rows,
       CASE WHEN sum((price - m) * (price - m)) > 0 THEN 1 - sum(r * r) / sum((price - m) * (price - m)) END AS r2
FROM s"""

HOLDOUT_SPLIT_SQL = f"""
SELECT application_id, ({_H.format(id='application_id')} % 100) < 20 AS is_test FROM credit_applications"""

STRATIFIED_SPLIT_SQL = f"""
WITH c AS (SELECT candidate_id, hired, {_H.format(id='candidate_id')} AS h FROM candidates WHERE hired IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY hired ORDER BY h, candidate_id) AS rn,
             count(*) OVER (PARTITION BY hired) AS n FROM c)
SELECT candidate_id, hired, rn <= ceil(0.2 * n) AS is_test FROM r"""

VALIDATION_SPLIT_SQL = f"""
WITH t AS (SELECT application_id FROM credit_applications WHERE ({_H.format(id='application_id')} % 100) >= 20),
r AS (SELECT application_id, row_number() OVER (ORDER BY application_id) AS rn, count(*) OVER () AS n FROM t)
SELECT application_id, CASE WHEN rn <= floor(0.8 * n) THEN 'train' ELSE 'validation' END AS part FROM r"""

CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT hired, count(*) AS class_rows FROM candidates WHERE hired IS NOT NULL GROUP BY hired)
SELECT hired, class_rows, (SELECT sum(class_rows) FROM c) / ((SELECT count(*) FROM c) * CAST(class_rows AS DOUBLE)) AS weight
FROM c"""

TARGET_ENCODE_SQL = f"""
WITH t AS (SELECT school, avg(hired) AS rate FROM candidates
           WHERE hired IS NOT NULL AND ({_H.format(id='candidate_id')} % 100) >= 20 GROUP BY school)
SELECT c.candidate_id, c.school, t.rate AS school_hired_rate FROM candidates c LEFT JOIN t ON c.school = t.school"""
