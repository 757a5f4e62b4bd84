"""Reference SQL (DuckDB dialect) for request validation (the error wording is not compared)."""

REQUEST_VALIDATION_SQL = r"""
WITH r AS (SELECT DISTINCT request_id, endpoint, body FROM score_requests),
j AS (SELECT request_id, endpoint, body,
             coalesce(try(json_type(body)) = 'OBJECT', false) AS obj FROM r),
f AS (SELECT request_id, endpoint, obj,
  CASE WHEN obj THEN try(json_type(body, '$.age')) END AS ta, CASE WHEN obj THEN try(json_extract_string(body, '$.age')) END AS va,
  CASE WHEN obj THEN try(json_type(body, '$.income')) END AS ti, CASE WHEN obj THEN try(json_extract_string(body, '$.income')) END AS vi,
  CASE WHEN obj THEN try(json_type(body, '$.credit_score')) END AS tc, CASE WHEN obj THEN try(json_extract_string(body, '$.credit_score')) END AS vc,
  CASE WHEN obj THEN try(json_type(body, '$.has_default')) END AS td, CASE WHEN obj THEN try(json_extract_string(body, '$.has_default')) END AS vd,
  CASE WHEN obj THEN try(json_type(body, '$.school')) END AS ts, CASE WHEN obj THEN try(json_extract_string(body, '$.school')) END AS vs,
  CASE WHEN obj THEN try(json_type(body, '$.year')) END AS ty, CASE WHEN obj THEN try(json_extract_string(body, '$.year')) END AS vy
  FROM j),
c AS (SELECT request_id, endpoint, obj,
  CASE WHEN ta IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(va AS DOUBLE) = floor(TRY_CAST(va AS DOUBLE)) THEN TRY_CAST(TRY_CAST(va AS DOUBLE) AS INTEGER)
       WHEN ta = 'VARCHAR' AND regexp_full_match(va, '[+-]?[0-9]+') THEN TRY_CAST(va AS INTEGER) END AS age,
  CASE WHEN ti IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(vi AS DOUBLE)
       WHEN ti = 'VARCHAR' AND regexp_full_match(vi, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(vi AS DOUBLE) END AS income,
  CASE WHEN tc IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(vc AS DOUBLE) = floor(TRY_CAST(vc AS DOUBLE)) THEN TRY_CAST(TRY_CAST(vc AS DOUBLE) AS INTEGER)
       WHEN tc = 'VARCHAR' AND regexp_full_match(vc, '[+-]?[0-9]+') THEN TRY_CAST(vc AS INTEGER) END AS credit_score,
  CASE WHEN td IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(vd AS DOUBLE) = floor(TRY_CAST(vd AS DOUBLE)) THEN TRY_CAST(TRY_CAST(vd AS DOUBLE) AS INTEGER)
       WHEN td = 'VARCHAR' AND regexp_full_match(vd, '[+-]?[0-9]+') THEN TRY_CAST(vd AS INTEGER) END AS has_default,
  CASE WHEN ts IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(trunc(TRY_CAST(vs AS DOUBLE)) AS INTEGER)
       WHEN ts = 'VARCHAR' AND regexp_full_match(vs, '[+-]?[0-9]+') THEN TRY_CAST(vs AS INTEGER) END AS school,
  CASE WHEN ty IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(trunc(TRY_CAST(vy AS DOUBLE)) AS INTEGER)
       WHEN ty = 'VARCHAR' AND regexp_full_match(vy, '[+-]?[0-9]+') THEN TRY_CAST(vy AS INTEGER) END AS year
  FROM f),
v AS (SELECT *, coalesce(obj, false) AND (
        (endpoint = 'credit' AND age IS NOT NULL AND income IS NOT NULL AND credit_score IS NOT NULL AND has_default IS NOT NULL)
     OR (endpoint = 'hiring' AND school IS NOT NULL AND year IS NOT NULL)) AS ok FROM c)
SELECT request_id, endpoint, ok AS valid, CASE WHEN ok THEN NULL ELSE 'rejected' END AS error,
  CASE WHEN ok AND endpoint = 'credit' THEN age END AS age, CASE WHEN ok AND endpoint = 'credit' THEN income END AS income,
  CASE WHEN ok AND endpoint = 'credit' THEN credit_score END AS credit_score,
  CASE WHEN ok AND endpoint = 'credit' THEN has_default END AS has_default,
  CASE WHEN ok AND endpoint = 'hiring' THEN school END AS school, CASE WHEN ok AND endpoint = 'hiring' THEN year END AS year
FROM v"""

REQUEST_DRIFT_SQL = "WITH checked AS (" + REQUEST_VALIDATION_SQL + """),
months AS (SELECT DISTINCT request_id, CAST(date_trunc('month', received_at) AS DATE) AS month FROM score_requests),
wide AS (SELECT * FROM checked JOIN months USING (request_id) WHERE valid),
sent AS (
  SELECT endpoint, month, 'age' AS feature, CAST(age AS DOUBLE) AS value FROM wide WHERE endpoint = 'credit'
  UNION ALL SELECT endpoint, month, 'income', income FROM wide WHERE endpoint = 'credit'
  UNION ALL SELECT endpoint, month, 'credit_score', credit_score FROM wide WHERE endpoint = 'credit'
  UNION ALL SELECT endpoint, month, 'has_default', has_default FROM wide WHERE endpoint = 'credit'
  UNION ALL SELECT endpoint, month, 'school', school FROM wide WHERE endpoint = 'hiring'
  UNION ALL SELECT endpoint, month, 'year', year FROM wide WHERE endpoint = 'hiring'),
train AS (
  SELECT 'credit' AS endpoint, 'age' AS feature, CAST(age AS DOUBLE) AS value FROM credit_applications
  UNION ALL SELECT 'credit', 'income', income FROM credit_applications
  UNION ALL SELECT 'credit', 'credit_score', credit_score FROM credit_applications
  UNION ALL SELECT 'credit', 'has_default', has_default FROM credit_applications
  UNION ALL SELECT 'hiring', 'school', school FROM candidates WHERE hired IS NOT NULL
  UNION ALL SELECT 'hiring', 'year', years_experience FROM candidates WHERE hired IS NOT NULL),
s AS (SELECT endpoint, month, feature, count(*) AS requests, avg(value) AS request_mean FROM sent GROUP BY ALL),
t AS (SELECT endpoint, feature, count(*) AS total, avg(value) AS training_mean FROM train GROUP BY ALL),
spots AS (SELECT endpoint, feature, value FROM sent UNION SELECT endpoint, feature, value FROM train),
sn AS (SELECT endpoint, month, feature, value, count(*) AS n FROM sent GROUP BY ALL),
tn AS (SELECT endpoint, feature, value, count(*) AS n FROM train GROUP BY ALL),
steps AS (
  SELECT s.endpoint, s.month, s.feature,
         sum(coalesce(sn.n, 0)) OVER w / s.requests - sum(coalesce(tn.n, 0)) OVER w / t.total AS gap
  FROM s JOIN spots p USING (endpoint, feature) LEFT JOIN t USING (endpoint, feature)
  LEFT JOIN sn ON sn.endpoint = s.endpoint AND sn.month = s.month AND sn.feature = s.feature AND sn.value = p.value
  LEFT JOIN tn ON tn.endpoint = s.endpoint AND tn.feature = s.feature AND tn.value = p.value
  WINDOW w AS (PARTITION BY s.endpoint, s.month, s.feature ORDER BY p.value))
SELECT s.endpoint, s.month, s.feature, s.requests, s.request_mean, t.training_mean, max(abs(k.gap)) AS drift
FROM s LEFT JOIN t USING (endpoint, feature) JOIN steps k ON k.endpoint = s.endpoint AND k.month = s.month AND k.feature = s.feature
GROUP BY ALL"""
