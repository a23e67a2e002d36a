-- Everything recorded for the smallest patient number: rows, pickups, consultations and status outcome.
WITH t AS (SELECT min(rtrim(nid, ' ')) AS nid FROM t_paciente)
SELECT 'patient' AS kind, rtrim(nid, ' ') AS nid, accessfilepath, CAST(datainiciotarv AS DATE) AS event_date,
       CAST(datasaidatarv AS DATE) AS next_date, codestado AS code
FROM t_paciente WHERE rtrim(nid, ' ') = (SELECT nid FROM t)
UNION ALL
SELECT 'pickup', rtrim(nid, ' '), accessfilepath, CAST(datatarv AS DATE), CAST(dataproxima AS DATE), codregime
FROM t_tarv WHERE rtrim(nid, ' ') = (SELECT nid FROM t)
UNION ALL
SELECT 'consultation', rtrim(nid, ' '), accessfilepath, CAST(dataseguimento AS DATE),
       CAST(dataproximaconsulta AS DATE), estadiooms
FROM t_seguimento WHERE rtrim(nid, ' ') = (SELECT nid FROM t)
UNION ALL
SELECT 'status', nid, accessfilepath, DATE '2019-12-21', CAST(NULL AS DATE), outcome
FROM {{tx_curr_status}} s WHERE nid = (SELECT nid FROM t)
