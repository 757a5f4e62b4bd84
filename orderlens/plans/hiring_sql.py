"""Reference SQL (DuckDB dialect) for the nearest-neighbour candidate jobs (brute force)."""

from orderlens.plans.requests_sql import REQUEST_VALIDATION_SQL

_H = "CAST(('0x' || substr(md5('42:' || CAST(candidate_id AS VARCHAR)), 1, 15)) AS BIGINT)"

EXAM_PASS_KNN_SQL = f"""
WITH c AS (SELECT candidate_id, mid_score, final_score,
                  CASE WHEN 4 * mid_score + 6 * final_score >= 500 THEN 1 ELSE 0 END AS passed,
                  ({_H} % 100) < 20 AS t FROM candidates),
tr AS (SELECT * FROM c WHERE NOT t), te AS (SELECT * FROM c WHERE t),
nb AS (SELECT te.candidate_id, tr.passed AS lp,
              row_number() OVER (PARTITION BY te.candidate_id ORDER BY
                 (te.mid_score - tr.mid_score) * (te.mid_score - tr.mid_score)
               + (te.final_score - tr.final_score) * (te.final_score - tr.final_score), tr.candidate_id) AS rn
       FROM te, tr),
v AS (SELECT candidate_id, CAST(CASE WHEN 2 * sum(lp) > count(*) THEN 1 ELSE 0 END AS INTEGER) AS predicted
      FROM nb WHERE rn <= 3 GROUP BY candidate_id)
SELECT te.candidate_id, te.passed, v.predicted FROM te LEFT JOIN v ON te.candidate_id = v.candidate_id"""

HIRING_K_SWEEP_SQL = f"""
WITH c AS (SELECT candidate_id, school, years_experience, hired, ({_H} % 100) < 20 AS t
           FROM candidates WHERE hired IS NOT NULL),
tr AS (SELECT * FROM c WHERE NOT t), te AS (SELECT * FROM c WHERE t),
nb AS (SELECT te.candidate_id, te.hired AS y, tr.hired AS lh,
              row_number() OVER (PARTITION BY te.candidate_id ORDER BY
                 (te.school - tr.school) * (te.school - tr.school)
               + (te.years_experience - tr.years_experience) * (te.years_experience - tr.years_experience),
               tr.candidate_id) AS rn
       FROM te, tr),
ks AS (SELECT * FROM range(1, 16) r(k)),
v AS (SELECT ks.k, nb.candidate_id, max(nb.y) AS y, CASE WHEN 2 * sum(nb.lh) > count(*) THEN 1 ELSE 0 END AS pred
      FROM ks JOIN nb ON nb.rn <= ks.k GROUP BY ks.k, nb.candidate_id)
SELECT CAST(k AS INTEGER) AS k, count(*) AS test_rows, avg(CASE WHEN pred = y THEN 1.0 ELSE 0.0 END) AS accuracy
FROM v GROUP BY k"""

HIRING_KNN_SERVICE_SQL = f"""
WITH rv AS ({REQUEST_VALIDATION_SQL}),
q AS (SELECT request_id, school, year FROM rv WHERE valid AND endpoint = 'hiring'),
tr AS (SELECT candidate_id, school, years_experience, hired FROM candidates WHERE hired IS NOT NULL),
nb AS (SELECT q.request_id, tr.hired AS lh,
              row_number() OVER (PARTITION BY q.request_id ORDER BY
                 (q.school - tr.school) * (q.school - tr.school)
               + (q.year - tr.years_experience) * (q.year - tr.years_experience), tr.candidate_id) AS rn
       FROM q, tr),
v AS (SELECT request_id, CASE WHEN 2 * sum(lh) > count(*) THEN 1 ELSE 0 END AS pred FROM nb WHERE rn <= 5 GROUP BY request_id)
SELECT q.request_id, q.school, q.year, CASE WHEN v.pred = 1 THEN 'Alındı' ELSE 'Alınmadı' END AS hired
FROM q LEFT JOIN v ON q.request_id = v.request_id"""
