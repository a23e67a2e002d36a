-- Records per folded province and outcome on 2019-12-21.
WITH prov AS (
  SELECT hdd, accessfilepath,
         CASE WHEN count(DISTINCT upper(trim(strip_accents(provincia)))) = 1
              THEN max(upper(trim(strip_accents(provincia)))) END AS province
  FROM t_hdd GROUP BY hdd, accessfilepath)
SELECT province, outcome, CAST(count(DISTINCT (nid, accessfilepath)) AS BIGINT) AS patients
FROM {{tx_curr_status}} s LEFT JOIN prov USING (hdd, accessfilepath)
GROUP BY ALL
