-- Per facility: active records, final-eligible ones, those on 3M or 6M supplies at the last pickup.
WITH ld AS (SELECT nid, accessfilepath, dias FROM (
              SELECT rtrim(nid, ' ') AS nid, accessfilepath, dias,
                     row_number() OVER (PARTITION BY rtrim(nid, ' '), accessfilepath
                       ORDER BY CAST(datatarv AS DATE) DESC, CAST(dataproxima AS DATE) DESC NULLS LAST,
                                dias DESC NULLS LAST) AS rn
              FROM t_tarv WHERE CAST(datatarv AS DATE) <= DATE '2019-12-21') WHERE rn = 1),
a AS (SELECT s.nid, s.accessfilepath, s.hdd,
             CASE WHEN ld.dias BETWEEN 83 AND 97 THEN '3M' WHEN ld.dias BETWEEN 173 AND 187 THEN '6M' END AS cls,
             coalesce(e.final = 'eligible', FALSE) AS el
      FROM {{tx_curr_status}} s LEFT JOIN ld USING (nid, accessfilepath)
      LEFT JOIN {{eligible_6mdd}} e ON e.nid = s.nid AND e.accessfilepath = s.accessfilepath
      WHERE s.status = 'Active')
SELECT hdd, CAST(count(DISTINCT (nid, accessfilepath)) AS BIGINT) AS active,
       CAST(count(DISTINCT CASE WHEN el THEN (nid, accessfilepath) END) AS BIGINT) AS eligible,
       CAST(count(DISTINCT CASE WHEN cls = '3M' THEN (nid, accessfilepath) END) AS BIGINT) AS on_3m,
       CAST(count(DISTINCT CASE WHEN cls = '6M' THEN (nid, accessfilepath) END) AS BIGINT) AS on_6m,
       CAST(count(DISTINCT CASE WHEN el AND cls IS NULL THEN (nid, accessfilepath) END) AS BIGINT) AS eligible_not_on_mdd
FROM a GROUP BY hdd
