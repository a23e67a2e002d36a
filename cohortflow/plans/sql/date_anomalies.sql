-- Rows whose dates are in an impossible order, or exits after 2019-12-21.
SELECT 'pickup' AS kind, rtrim(nid, ' ') AS nid, accessfilepath, CAST(datatarv AS DATE) AS event_date,
       CAST(dataproxima AS DATE) AS other_date
FROM t_tarv WHERE CAST(dataproxima AS DATE) < CAST(datatarv AS DATE)
UNION ALL
SELECT 'consultation', rtrim(nid, ' '), accessfilepath, CAST(dataseguimento AS DATE),
       CAST(dataproximaconsulta AS DATE)
FROM t_seguimento WHERE CAST(dataproximaconsulta AS DATE) < CAST(dataseguimento AS DATE)
UNION ALL
SELECT 'exit', rtrim(nid, ' '), accessfilepath, CAST(datainiciotarv AS DATE), CAST(datasaidatarv AS DATE)
FROM t_paciente WHERE CAST(datasaidatarv AS DATE) > DATE '2019-12-21'
