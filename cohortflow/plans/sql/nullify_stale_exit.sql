-- Exit dates cleared when a later pickup or consultation follows them.
WITH lp AS (SELECT rtrim(nid, ' ') AS nid, accessfilepath, max(CAST(datatarv AS DATE)) AS p FROM t_tarv GROUP BY 1, 2),
lc AS (SELECT rtrim(nid, ' ') AS nid, accessfilepath, max(CAST(dataseguimento AS DATE)) AS c
       FROM t_seguimento GROUP BY 1, 2),
j AS (SELECT pr.nid, pr.accessfilepath, pr.x, pr.code,
             COALESCE(pr.x IS NOT NULL AND (lp.p > pr.x OR lc.c > pr.x), FALSE) AS stale
      FROM {{_patient_rows}} pr LEFT JOIN lp USING (nid, accessfilepath) LEFT JOIN lc USING (nid, accessfilepath))
SELECT nid, accessfilepath, CASE WHEN stale THEN NULL ELSE x END AS exit_date, code AS exit_code,
       CAST(stale AS INTEGER) AS stale
FROM j
