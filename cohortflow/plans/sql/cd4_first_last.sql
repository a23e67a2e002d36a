-- First and last absolute CD4 per nid (undated first, largest result on a date tie), gaps and severity.
WITH r AS (SELECT nid, d, r FROM {{_labs}} WHERE exam = 'CD4' AND param = 'ABSOLUTO'),
f AS (SELECT nid, d, r FROM (SELECT *, row_number() OVER (PARTITION BY nid ORDER BY d ASC NULLS FIRST,
                                                            r DESC NULLS LAST) AS rn FROM r) WHERE rn = 1),
l AS (SELECT nid, d, r FROM (SELECT *, row_number() OVER (PARTITION BY nid ORDER BY d DESC NULLS LAST,
                                                            r DESC NULLS LAST) AS rn FROM r) WHERE rn = 1)
SELECT f.nid, f.d AS first_date, f.r AS first_result, l.d AS last_date, l.r AS last_result,
       (year(l.d) - year(f.d)) * 12 + month(l.d) - month(f.d) AS gap_months,
       date_diff('day', f.d, l.d) AS gap_days,
       CASE WHEN f.r < 200 THEN 'Severe' WHEN f.r BETWEEN 200 AND 349 THEN 'Advanced'
            WHEN f.r BETWEEN 350 AND 499 THEN 'Mild' WHEN f.r >= 500 THEN 'Not significant' END AS first_severity,
       CASE WHEN l.r < 200 THEN 'Severe' WHEN l.r BETWEEN 200 AND 349 THEN 'Advanced'
            WHEN l.r BETWEEN 350 AND 499 THEN 'Mild' WHEN l.r >= 500 THEN 'Not significant' END AS last_severity
FROM f JOIN l USING (nid)
