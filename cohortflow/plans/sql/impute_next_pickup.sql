-- Every pickup with its next date, imputed as pickup + 30 days when missing.
SELECT idtarv, accessfilepath, CAST(datatarv AS DATE) AS pickup_date,
       COALESCE(CAST(dataproxima AS DATE), CAST(datatarv AS DATE) + 30) AS next_pickup,
       CASE WHEN dataproxima IS NULL THEN 1 ELSE 0 END AS imputed
FROM t_tarv
