-- Facility, independent maxima of the visit dates and support-group start per patient record.
WITH geo AS (
  SELECT hdd, accessfilepath, max(trim(provincia)) AS province, max(trim(distrito)) AS district,
         max(trim(designacao)) AS facility
  FROM t_hdd GROUP BY hdd, accessfilepath),
t AS (SELECT rtrim(nid, ' ') AS nid, accessfilepath, max(CAST(datatarv AS DATE)) AS max_pickup,
             max(CAST(dataproxima AS DATE)) AS max_next_pickup FROM t_tarv GROUP BY 1, 2),
c AS (SELECT rtrim(nid, ' ') AS nid, accessfilepath, max(CAST(dataseguimento AS DATE)) AS max_consultation,
             max(CAST(dataproximaconsulta AS DATE)) AS max_next_consultation FROM t_seguimento GROUP BY 1, 2),
g AS (SELECT rtrim(nid, ' ') AS nid, accessfilepath, min(CAST(datainscricao AS DATE)) AS group_start
      FROM t_gaac_actividades GROUP BY 1, 2)
SELECT p.nid, p.accessfilepath, p.hdd, province, district, facility, p.s AS art_start, max_pickup,
       max_next_pickup, max_consultation, max_next_consultation, group_start
FROM {{_patient_rows}} p
LEFT JOIN geo USING (hdd, accessfilepath) LEFT JOIN t USING (nid, accessfilepath)
LEFT JOIN c USING (nid, accessfilepath) LEFT JOIN g USING (nid, accessfilepath)
