-- Monthly distinct pickups per district and dispensing class in one province since 2015-10-01.
WITH t AS (
  SELECT DISTINCT CAST(datatarv AS DATE) AS d, dias, accessfilepath, rtrim(nid, ' ') AS nid
  FROM t_tarv WHERE CAST(datatarv AS DATE) >= DATE '2015-10-01'),
h AS (
  SELECT DISTINCT accessfilepath,
         upper(trim(strip_accents(distrito))) AS district
  FROM t_hdd WHERE upper(trim(strip_accents(provincia))) = 'MONTEZIA')
SELECT district, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CASE WHEN dias BETWEEN 21 AND 35 THEN '1M' WHEN dias BETWEEN 83 AND 97 THEN '3M'
            WHEN dias BETWEEN 173 AND 187 THEN '6M' ELSE 'Other' END AS class,
       CAST(count(DISTINCT d) AS BIGINT) AS pickup_ct, CAST(count(*) AS BIGINT) AS pickups,
       CAST(count(DISTINCT nid) AS BIGINT) AS patients
FROM t JOIN h USING (accessfilepath)
GROUP BY ALL
