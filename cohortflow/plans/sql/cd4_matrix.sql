-- Long form of the absolute CD4 matrix per nid and visit rank.
WITH r AS (SELECT nid, d, r,
                  CASE WHEN r < 200 THEN 'Severe' WHEN r BETWEEN 200 AND 349 THEN 'Advanced'
                       WHEN r BETWEEN 350 AND 499 THEN 'Mild' WHEN r >= 500 THEN 'Not significant' END AS sev
           FROM {{_labs}} WHERE exam = 'CD4' AND param = 'ABSOLUTO' AND d IS NOT NULL),
per AS (SELECT nid, d AS test_date, CAST(count(*) AS BIGINT) AS results, max(r) AS max_result,
               max(sev) AS severity FROM r GROUP BY nid, d)
SELECT nid, CAST(row_number() OVER (PARTITION BY nid ORDER BY test_date) AS INTEGER) AS visit_rank,
       test_date, results, max_result, severity
FROM per
