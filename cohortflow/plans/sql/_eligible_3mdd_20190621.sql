-- Three-month eligibility on 2019-06-21 (same rules as on 2019-09-21).
WITH fp AS (SELECT rtrim(nid, ' ') AS nid, accessfilepath, min(CAST(datatarv AS DATE)) AS fp FROM t_tarv
            WHERE CAST(datatarv AS DATE) <= DATE '2019-06-21' GROUP BY 1, 2),
p AS (SELECT pr.nid, pr.accessfilepath, pr.hdd, 2019 - year(pr.datanasc) AS age,
             CASE WHEN pr.s IS NULL THEN fp.fp WHEN fp.fp IS NULL THEN pr.s WHEN fp.fp < pr.s THEN fp.fp ELSE pr.s END AS s2
      FROM {{_patient_rows}} pr LEFT JOIN fp USING (nid, accessfilepath)),
p2 AS (SELECT *, (2019 - year(s2)) * 12 + 6 - month(s2) AS months_on_art FROM p),
vl AS (SELECT nid, d, r FROM (
         SELECT nid, d, r, row_number() OVER (PARTITION BY nid ORDER BY d DESC, r DESC) AS rn
         FROM {{_labs}} WHERE exam = 'CARGA VIRAL' AND d < DATE '2019-06-21' AND r < 10000000) WHERE rn = 1),
g AS (SELECT rtrim(nid, ' ') AS nid, accessfilepath,
             max(CASE WHEN datainscricao IS NOT NULL AND (datasaida IS NULL OR CAST(datasaida AS DATE) >= DATE '2019-06-21')
                      THEN 1 ELSE 0 END) AS in_group
      FROM t_gaac_actividades GROUP BY 1, 2)
SELECT p2.nid, p2.accessfilepath, p2.hdd,
       CASE WHEN vl.r < 1000 AND coalesce(g.in_group, 0) = 0 THEN 'Eligible' ELSE 'Not Eligible' END AS eligible
FROM p2 JOIN vl USING (nid) LEFT JOIN g USING (nid, accessfilepath)
WHERE age >= 9 AND months_on_art >= 6
