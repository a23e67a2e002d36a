-- Regimen change across the last three look-back pickups of records seen in the quarter.
WITH coh AS (SELECT nid, accessfilepath FROM {{_last_pickups}}
             WHERE last_pickup BETWEEN DATE '2019-06-20' AND DATE '2019-09-21'),
t AS (SELECT DISTINCT rtrim(nid, ' ') AS nid, accessfilepath, idtarv, CAST(datatarv AS DATE) AS d,
             CAST(dataproxima AS DATE) AS nd, codregime AS reg
      FROM t_tarv WHERE CAST(datatarv AS DATE) BETWEEN DATE '2019-01-20' AND DATE '2019-06-19'),
r AS (SELECT *, row_number() OVER (PARTITION BY nid, accessfilepath ORDER BY d DESC, nd DESC NULLS LAST,
                                   reg DESC NULLS LAST, idtarv DESC NULLS LAST) AS k FROM t SEMI JOIN coh USING (nid, accessfilepath)),
w AS (SELECT nid, accessfilepath, count(*) AS n, max(CASE WHEN k = 1 THEN reg END) AS r1,
             max(CASE WHEN k = 2 THEN reg END) AS r2, max(CASE WHEN k = 3 THEN reg END) AS r3
      FROM r WHERE k <= 3 GROUP BY nid, accessfilepath)
SELECT nid, accessfilepath, r1 AS regimen_1, r2 AS regimen_2, r3 AS regimen_3,
       CASE WHEN coalesce(upper(rtrim(r1)) <> upper(rtrim(r2)), FALSE)
              OR coalesce(upper(rtrim(r2)) <> upper(rtrim(r3)), FALSE) THEN 'changed_regime'
            ELSE 'same_regime' END AS result
FROM w WHERE n >= 2
