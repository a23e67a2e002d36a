-- Distinct pickups and patients per source file, day and dispensing class.
WITH t AS (SELECT DISTINCT ON (accessfilepath, idtarv) accessfilepath, idtarv, rtrim(nid, ' ') AS nid,
                  CAST(datatarv AS DATE) AS day, dias
           FROM t_tarv ORDER BY accessfilepath, idtarv, datatarv, nid)
SELECT accessfilepath, day,
       CASE WHEN dias BETWEEN 21 AND 35 THEN '1M' WHEN dias BETWEEN 83 AND 97 THEN '3M'
            WHEN dias BETWEEN 173 AND 187 THEN '6M' ELSE 'Other' END AS class,
       CAST(count(DISTINCT idtarv) AS BIGINT) AS pickups, CAST(count(DISTINCT nid) AS BIGINT) AS patients
FROM t GROUP BY ALL
