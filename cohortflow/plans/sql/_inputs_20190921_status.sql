-- Status of every patient record on 2019-09-21 (same rules as on 2019-12-21).
WITH pat AS (
  SELECT * FROM (
    SELECT rtrim(nid, ' ') AS nid, accessfilepath, hdd, CAST(dataabertura AS DATE) AS enrolled,
           CAST(datainiciotarv AS DATE) AS s, CAST(datasaidatarv AS DATE) AS x, codestado AS code,
           row_number() OVER (PARTITION BY rtrim(nid, ' '), accessfilepath ORDER BY
             hdd DESC NULLS LAST, sexo DESC NULLS LAST, CAST(datanasc AS DATE) DESC NULLS LAST,
             idade DESC NULLS LAST, meses DESC NULLS LAST, current_age DESC NULLS LAST,
             codproveniencia DESC NULLS LAST, CAST(dataabertura AS DATE) DESC NULLS LAST,
             CAST(datadiagnostico AS DATE) DESC NULLS LAST, CAST(datainiciotarv AS DATE) DESC NULLS LAST,
             CAST(datasaidatarv AS DATE) DESC NULLS LAST, codestado DESC NULLS LAST) AS rn
    FROM t_paciente) WHERE rn = 1),
pk AS (
  SELECT rtrim(nid, ' ') AS nid, accessfilepath, CAST(datatarv AS DATE) AS d,
         CAST(dataproxima AS DATE) AS nd, dias
  FROM t_tarv WHERE CAST(datatarv AS DATE) <= DATE '2019-09-21'),
lastp AS (
  SELECT nid, accessfilepath, d AS p, nd AS np FROM (
    SELECT *, row_number() OVER (PARTITION BY nid, accessfilepath
                                 ORDER BY d DESC, nd DESC NULLS LAST, dias DESC NULLS LAST) AS rn
    FROM pk) WHERE rn = 1),
firstp AS (SELECT nid, accessfilepath, min(d) AS fp FROM pk GROUP BY nid, accessfilepath),
lastc AS (
  SELECT nid, accessfilepath, d AS c, nd AS nc FROM (
    SELECT rtrim(nid, ' ') AS nid, accessfilepath, CAST(dataseguimento AS DATE) AS d,
           CAST(dataproximaconsulta AS DATE) AS nd,
           row_number() OVER (PARTITION BY rtrim(nid, ' '), accessfilepath
                              ORDER BY CAST(dataseguimento AS DATE) DESC,
                                       CAST(dataproximaconsulta AS DATE) DESC NULLS LAST) AS rn
    FROM t_seguimento WHERE CAST(dataseguimento AS DATE) <= DATE '2019-09-21') WHERE rn = 1),
base AS (
  SELECT pat.*, lastp.p, lastp.np, lastc.c, lastc.nc, firstp.fp,
         CASE WHEN pat.s IS NULL THEN firstp.fp WHEN firstp.fp IS NULL THEN pat.s
              WHEN firstp.fp < pat.s THEN firstp.fp ELSE pat.s END AS s2,
         CASE WHEN lastp.p IS NOT NULL THEN DATE '2019-09-21' END AS e,
         CASE upper(trim(pat.code)) WHEN 'ABANDONO' THEN 'Abandon' WHEN 'SUSPENDER TRATAMENTO' THEN 'ART Suspend'
              WHEN 'TRANSFERIDO PARA' THEN 'Transferred Out' WHEN 'OBITOU' THEN 'Dead' WHEN 'OBITO' THEN 'Dead' END AS label
  FROM pat
  LEFT JOIN lastp USING (nid, accessfilepath)
  LEFT JOIN lastc USING (nid, accessfilepath)
  LEFT JOIN firstp USING (nid, accessfilepath)),
act AS (
  SELECT *, COALESCE(enrolled IS NOT NULL AND s2 < e
                     AND (nc >= e - 28 OR (np >= e - 28 AND (x IS NULL OR x > e OR x < p OR x < c))),
                     FALSE) AS active
  FROM base)
SELECT nid, accessfilepath, hdd, s2 AS art_start, p AS last_pickup, np AS next_pickup,
       c AS last_consultation, nc AS next_consultation, x AS exit_date, code AS exit_code,
       CASE WHEN active THEN 'Active' ELSE 'Not Active' END AS status,
       CASE
         WHEN NOT active AND code IS NOT NULL AND x <= e AND x >= p AND x >= c THEN label
         WHEN NOT active AND code IS NULL THEN 'LTFU'
         WHEN (NOT active AND x < p) OR x < c THEN 'LTFU'
         WHEN NOT active AND p IS NULL AND np IS NULL AND nc IS NULL THEN 'LTFU'
         WHEN active THEN 'Active'
         WHEN (x > DATE '2019-09-21' OR x IS NULL)
              AND (np < DATE '2019-09-21' - 28 OR nc < DATE '2019-09-21' - 28) THEN 'LTFU'
         WHEN NOT active AND code IS NOT NULL AND x <= DATE '2019-09-21'
              AND (p < DATE '2019-09-21' OR c < DATE '2019-09-21') THEN label
       END AS outcome
FROM act
