-- Twelve-month retention for starts since 2012, run date 2020-02-10, rules written case by case.
WITH pat AS (
  SELECT * FROM (
    SELECT rtrim(nid, ' ') AS nid, accessfilepath, hdd, sexo, CAST(datainiciotarv AS DATE) AS s,
           CAST(datasaidatarv AS DATE) AS x, codestado AS code,
           row_number() OVER (PARTITION BY rtrim(nid, ' '), accessfilepath ORDER BY
             hdd DESC NULLS LAST, sexo DESC NULLS LAST, CAST(datanasc AS DATE) DESC NULLS LAST,
             idade DESC NULLS LAST, meses DESC NULLS LAST, current_age DESC NULLS LAST,
             codproveniencia DESC NULLS LAST, CAST(dataabertura AS DATE) DESC NULLS LAST,
             CAST(datadiagnostico AS DATE) DESC NULLS LAST, CAST(datainiciotarv AS DATE) DESC NULLS LAST,
             CAST(datasaidatarv AS DATE) DESC NULLS LAST, codestado DESC NULLS LAST) AS rn
    FROM t_paciente) WHERE rn = 1 AND s >= DATE '2012-01-01'),
coh AS (SELECT *, CAST(s + INTERVAL 12 MONTH AS DATE) AS o FROM pat),
lp AS (
  SELECT nid, accessfilepath, p, np FROM (
    SELECT coh.nid, coh.accessfilepath, CAST(t.datatarv AS DATE) AS p, CAST(t.dataproxima AS DATE) AS np,
           row_number() OVER (PARTITION BY coh.nid, coh.accessfilepath
                              ORDER BY CAST(t.datatarv AS DATE) DESC, CAST(t.dataproxima AS DATE) DESC NULLS LAST) AS rn
    FROM coh JOIN t_tarv t ON rtrim(t.nid, ' ') = coh.nid AND t.accessfilepath = coh.accessfilepath
    WHERE CAST(t.datatarv AS DATE) <= coh.o) WHERE rn = 1),
lc AS (
  SELECT nid, accessfilepath, c, nc FROM (
    SELECT coh.nid, coh.accessfilepath, CAST(v.dataseguimento AS DATE) AS c,
           CAST(v.dataproximaconsulta AS DATE) AS nc,
           row_number() OVER (PARTITION BY coh.nid, coh.accessfilepath
                              ORDER BY CAST(v.dataseguimento AS DATE) DESC,
                                       CAST(v.dataproximaconsulta AS DATE) DESC NULLS LAST) AS rn
    FROM coh JOIN t_seguimento v ON rtrim(v.nid, ' ') = coh.nid AND v.accessfilepath = coh.accessfilepath
    WHERE CAST(v.dataseguimento AS DATE) <= coh.o) WHERE rn = 1),
j AS (
  SELECT coh.*, lp.p, lp.np, lc.c, lc.nc FROM coh
  JOIN lp USING (nid, accessfilepath) LEFT JOIN lc USING (nid, accessfilepath)
  WHERE lp.p >= coh.s),
st AS (
  SELECT *, CASE
      WHEN o > DATE '2020-02-10' THEN 'Not Evaluated'
      WHEN (o - 90 < p OR (o - 60 < np AND np <= o) OR o - 90 < c)
           AND (x IS NULL OR x < p OR x < c OR x > o) THEN 'Retained'
      ELSE 'Not Retained' END AS retained_status
  FROM j)
SELECT nid, accessfilepath, hdd,
       CASE WHEN upper(trim(sexo)) IN ('F', 'M') THEN upper(trim(sexo)) END AS sex,
       s AS art_start, CAST(year(s) AS INTEGER) AS cohort_year,
       CAST(year(s) + CASE WHEN month(s) > 9 OR (month(s) = 9 AND day(s) >= 21) THEN 1 ELSE 0 END AS INTEGER)
         AS fiscal_year,
       o AS outcome_date, x AS exit_date, code AS exit_code, p AS last_pickup, np AS next_pickup,
       c AS last_consultation, nc AS next_consultation, retained_status,
       CASE WHEN retained_status <> 'Not Retained' THEN retained_status
            WHEN x < o AND upper(trim(code)) = 'TRANSFERIDO PARA' THEN 'Transferred Out'
            WHEN x < o AND upper(trim(code)) IN ('OBITOU', 'OBITO') THEN 'Dead'
            ELSE 'LTFU' END AS outcome
FROM st
