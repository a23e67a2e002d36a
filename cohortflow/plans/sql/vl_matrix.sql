-- Long form of the viral-load matrix per nid and test rank.
WITH per AS (SELECT nid, d AS test_date, max(r) AS result, CAST(count(*) AS BIGINT) AS results
             FROM {{_labs}} WHERE exam = 'CARGA VIRAL' AND d IS NOT NULL GROUP BY nid, d)
SELECT nid, CAST(row_number() OVER (PARTITION BY nid ORDER BY test_date) AS INTEGER) AS rank,
       test_date, result, results
FROM per
