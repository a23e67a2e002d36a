-- Records per year of last pickup and regimen of that pickup.
SELECT CAST(year(last_pickup) AS INTEGER) AS year, upper(trim(last_regimen)) AS regimen,
       CAST(count(DISTINCT (nid, accessfilepath)) AS BIGINT) AS patients
FROM {{_last_pickups}} GROUP BY ALL
