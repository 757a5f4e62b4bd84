"""Reference SQL (DuckDB dialect) for the message jobs.

Java lower-cases 'İ' to 'i' plus a combining dot while DuckDB maps it to 'i'; the SQL
spells the Java mapping out before lower-casing.
"""

_TERMS = r"""
lc AS (SELECT message_id, label, lower(replace(text, 'İ', 'i' || chr(775))) AS t FROM messages),
tk AS (SELECT message_id, unnest(regexp_extract_all(t, '[\p{L}\p{N}_]{2,}')) AS term FROM lc),
tc AS (SELECT message_id, term, count(*) AS n FROM tk GROUP BY message_id, term)
"""

MESSAGE_TERM_COUNTS_SQL = "WITH " + _TERMS + "SELECT message_id, term, n FROM tc"

_H = "CAST(('0x' || substr(md5('42:' || CAST(message_id AS VARCHAR)), 1, 15)) AS BIGINT)"

SPAM_FILTER_SQL = "WITH " + _TERMS + f""",
m AS (SELECT message_id, label, ({_H} % 100) < 25 AS is_test FROM messages),
tr AS (SELECT message_id, label FROM m WHERE label IS NOT NULL AND NOT is_test),
cnt AS (SELECT tc.term, sum(CASE WHEN tr.label = 1 THEN n ELSE 0 END) AS c1,
               sum(CASE WHEN tr.label = 0 THEN n ELSE 0 END) AS c0
        FROM tc JOIN tr ON tc.message_id = tr.message_id GROUP BY tc.term),
tot AS (SELECT sum(c1) AS t1, sum(c0) AS t0, count(*) AS v FROM cnt),
pri AS (SELECT ln(count(*) FILTER (WHERE label = 1) / CAST(count(*) AS DOUBLE))
             - ln(count(*) FILTER (WHERE label = 0) / CAST(count(*) AS DOUBLE)) AS prior FROM tr),
w AS (SELECT term, ln((c1 + 1) / CAST(t1 + v AS DOUBLE)) - ln((c0 + 1) / CAST(t0 + v AS DOUBLE)) AS lo FROM cnt, tot),
s AS (SELECT tc.message_id, sum(tc.n * w.lo) AS s FROM tc JOIN w ON tc.term = w.term GROUP BY tc.message_id),
sc AS (SELECT m.message_id, m.label, pri.prior + coalesce(s.s, 0) AS score
       FROM m CROSS JOIN pri LEFT JOIN s ON m.message_id = s.message_id WHERE m.is_test OR m.label IS NULL)
SELECT message_id, label, score, CAST(CASE WHEN score > 0 THEN 1 ELSE 0 END AS INTEGER) AS predicted FROM sc"""

SPAM_CROSS_VALIDATE_SQL = "WITH " + _TERMS + f""",
m AS (SELECT message_id, label, CAST({_H} % 5 AS INTEGER) AS fold FROM messages WHERE label IS NOT NULL),
f AS (SELECT * FROM (VALUES (0), (1), (2), (3), (4)) v(k)),
tr AS (SELECT f.k, m.message_id, m.label FROM f JOIN m ON m.fold <> f.k),
cnt AS (SELECT tr.k, tc.term, sum(CASE WHEN tr.label = 1 THEN n ELSE 0 END) AS c1,
               sum(CASE WHEN tr.label = 0 THEN n ELSE 0 END) AS c0
        FROM tc JOIN tr ON tc.message_id = tr.message_id GROUP BY tr.k, tc.term),
tot AS (SELECT k, sum(c1) AS t1, sum(c0) AS t0, count(*) AS v FROM cnt GROUP BY k),
pri AS (SELECT k, ln(count(*) FILTER (WHERE label = 1) / CAST(count(*) AS DOUBLE))
             - ln(count(*) FILTER (WHERE label = 0) / CAST(count(*) AS DOUBLE)) AS prior FROM tr GROUP BY k),
w AS (SELECT cnt.k, term, ln((c1 + 1) / CAST(t1 + v AS DOUBLE)) - ln((c0 + 1) / CAST(t0 + v AS DOUBLE)) AS lo
      FROM cnt JOIN tot ON cnt.k = tot.k),
s AS (SELECT tc.message_id, sum(tc.n * w.lo) AS s FROM tc JOIN m ON tc.message_id = m.message_id
      JOIN w ON tc.term = w.term AND w.k = m.fold GROUP BY tc.message_id),
sc AS (SELECT m.fold, m.label, pri.prior + coalesce(s.s, 0) AS score
       FROM m JOIN pri ON pri.k = m.fold LEFT JOIN s ON m.message_id = s.message_id)
SELECT fold, count(*) AS rows, avg(CASE WHEN label = CASE WHEN score > 0 THEN 1 ELSE 0 END THEN 1.0 ELSE 0.0 END) AS accuracy
FROM sc GROUP BY fold"""
