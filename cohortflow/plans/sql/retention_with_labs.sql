-- The 12-month cohort with the last viral load by the outcome date and the first CD4 of any kind.
WITH coh AS (SELECT nid, accessfilepath, outcome, outcome_date FROM {{retention_12m_cohort}}),
vl AS (SELECT nid, accessfilepath, d, r FROM (
         SELECT coh.nid, coh.accessfilepath, l.d, l.r,
                row_number() OVER (PARTITION BY coh.nid, coh.accessfilepath ORDER BY l.d DESC, l.r DESC NULLS LAST) AS rn
         FROM coh JOIN {{_labs}} l ON l.nid = coh.nid
         WHERE l.exam = 'CARGA VIRAL' AND l.d <= coh.outcome_date) WHERE rn = 1),
cd AS (SELECT nid, d, r FROM (
         SELECT nid, d, r, row_number() OVER (PARTITION BY nid ORDER BY d ASC NULLS FIRST, r ASC NULLS FIRST) AS rn
         FROM {{_labs}} WHERE exam = 'CD4') WHERE rn = 1)
SELECT coh.nid, coh.accessfilepath, coh.outcome, vl.r AS vl_result, vl.d AS vl_date, cd.r AS cd4_result,
       cd.d AS cd4_date
FROM coh LEFT JOIN vl USING (nid, accessfilepath) LEFT JOIN cd ON cd.nid = coh.nid
