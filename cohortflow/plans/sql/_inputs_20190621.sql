-- Status inputs on 2019-06-21: latest pickup and consultation with next dates from the same rows.
SELECT pat.*, lp.p, lp.np, lc.c, lc.nc, DATE '2019-06-21' AS ev,
       CASE WHEN lp.p IS NOT NULL THEN DATE '2019-06-21' END AS e
FROM {{_patient_rows}} pat
LEFT JOIN (
  SELECT nid, accessfilepath, d AS p, nd AS np FROM (
    SELECT rtrim(nid, ' ') AS nid, accessfilepath, CAST(datatarv AS DATE) AS d, CAST(dataproxima AS DATE) AS nd,
           row_number() OVER (PARTITION BY rtrim(nid, ' '), accessfilepath
             ORDER BY CAST(datatarv AS DATE) DESC, CAST(dataproxima AS DATE) DESC NULLS LAST) AS rn
    FROM t_tarv WHERE CAST(datatarv AS DATE) <= DATE '2019-06-21') WHERE rn = 1) lp USING (nid, accessfilepath)
LEFT JOIN (
  SELECT nid, accessfilepath, d AS c, nd AS nc FROM (
    SELECT rtrim(nid, ' ') AS nid, accessfilepath, CAST(dataseguimento AS DATE) AS d,
           CAST(dataproximaconsulta AS DATE) AS nd,
           row_number() OVER (PARTITION BY rtrim(nid, ' '), accessfilepath
             ORDER BY CAST(dataseguimento AS DATE) DESC, CAST(dataproximaconsulta AS DATE) DESC NULLS LAST) AS rn
    FROM t_seguimento WHERE CAST(dataseguimento AS DATE) <= DATE '2019-06-21') WHERE rn = 1) lc
  USING (nid, accessfilepath)
