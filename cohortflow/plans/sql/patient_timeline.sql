-- First, last and second-last pickup and consultation per patient record as of 2019-12-21.
WITH pat AS (
  SELECT * FROM (
    SELECT rtrim(nid, ' ') AS nid, accessfilepath, CAST(datainiciotarv AS DATE) AS s,
           row_number() OVER (PARTITION BY rtrim(nid, ' '), accessfilepath ORDER BY
             hdd DESC NULLS LAST, sexo DESC NULLS LAST, CAST(datanasc AS DATE) DESC NULLS LAST,
             idade DESC NULLS LAST, meses DESC NULLS LAST, current_age DESC NULLS LAST,
             codproveniencia DESC NULLS LAST, CAST(dataabertura AS DATE) DESC NULLS LAST,
             CAST(datadiagnostico AS DATE) DESC NULLS LAST, CAST(datainiciotarv AS DATE) DESC NULLS LAST,
             CAST(datasaidatarv AS DATE) DESC NULLS LAST, codestado DESC NULLS LAST) AS rn
    FROM t_paciente) WHERE rn = 1),
pk AS (
  SELECT DISTINCT rtrim(nid, ' ') AS nid, accessfilepath, idtarv, CAST(datatarv AS DATE) AS d,
         CAST(dataproxima AS DATE) AS nd, dias
  FROM t_tarv WHERE CAST(datatarv AS DATE) <= DATE '2019-12-21'),
pr AS (SELECT *, row_number() OVER (PARTITION BY nid, accessfilepath
                                    ORDER BY d DESC, nd DESC NULLS LAST, idtarv DESC NULLS LAST) AS rk FROM pk),
cs AS (
  SELECT DISTINCT rtrim(nid, ' ') AS nid, accessfilepath, CAST(dataseguimento AS DATE) AS d,
         CAST(dataproximaconsulta AS DATE) AS nd, estadiooms, gravidez
  FROM t_seguimento WHERE CAST(dataseguimento AS DATE) <= DATE '2019-12-21'),
cr AS (SELECT *, row_number() OVER (PARTITION BY nid, accessfilepath
                                    ORDER BY d DESC, nd DESC NULLS LAST, estadiooms DESC NULLS LAST,
                                             gravidez DESC NULLS LAST) AS rk FROM cs),
agg_p AS (
  SELECT nid, accessfilepath, min(d) AS first_pickup,
         max(CASE WHEN rk = 1 THEN d END) AS last_pickup, max(CASE WHEN rk = 1 THEN nd END) AS last_next_pickup,
         max(CASE WHEN rk = 1 THEN dias END) AS days_supplied,
         max(CASE WHEN rk = 2 THEN d END) AS second_last_pickup,
         max(CASE WHEN rk = 2 THEN nd END) AS second_last_next_pickup
  FROM pr GROUP BY nid, accessfilepath),
agg_c AS (
  SELECT nid, accessfilepath,
         max(CASE WHEN rk = 1 THEN d END) AS last_consultation,
         max(CASE WHEN rk = 1 THEN nd END) AS last_next_consultation,
         max(CASE WHEN rk = 2 THEN d END) AS second_last_consultation,
         max(CASE WHEN rk = 2 THEN nd END) AS second_last_next_consultation
  FROM cr GROUP BY nid, accessfilepath)
SELECT pat.nid, pat.accessfilepath,
       CASE WHEN s IS NULL THEN first_pickup WHEN first_pickup IS NULL THEN s
            WHEN first_pickup < s THEN first_pickup ELSE s END AS art_start,
       first_pickup, last_pickup, last_next_pickup, days_supplied, second_last_pickup,
       second_last_next_pickup, last_consultation, last_next_consultation, second_last_consultation,
       second_last_next_consultation
FROM pat LEFT JOIN agg_p USING (nid, accessfilepath) LEFT JOIN agg_c USING (nid, accessfilepath)
