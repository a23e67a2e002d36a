-- Pickup rows per stage per source file and in total.
WITH d AS (SELECT idtarv, nid, datatarv, dataproxima, dias, codregime, tipotarv, accessfilepath,
                  count(*) AS copies
           FROM t_tarv GROUP BY ALL),
k AS (SELECT DISTINCT nid, accessfilepath FROM {{_patient_rows}}),
j AS (SELECT d.accessfilepath, d.copies,
             CASE WHEN EXISTS (SELECT 1 FROM k WHERE k.nid = rtrim(d.nid, ' ') AND k.accessfilepath = d.accessfilepath)
                  THEN 1 ELSE 0 END AS matched
      FROM d)
SELECT accessfilepath, CAST(sum(copies) AS BIGINT) AS raw, CAST(count(*) AS BIGINT) AS "distinct",
       CAST(sum(matched) AS BIGINT) AS matched,
       CAST(sum(copies) - count(*) AS BIGINT) AS lost_dedup, CAST(count(*) - sum(matched) AS BIGINT) AS lost_match
FROM j GROUP BY ROLLUP (accessfilepath)
