-- Latest viral load per nid (chosen before the date window), kept in the past year with 3 months on ART.
WITH l AS (SELECT nid, d, r FROM (
             SELECT nid, d, r, row_number() OVER (PARTITION BY nid ORDER BY d DESC, r DESC NULLS LAST) AS rn
             FROM {{_labs}} WHERE exam = 'CARGA VIRAL' AND d IS NOT NULL) WHERE rn = 1),
st AS (SELECT rtrim(nid, ' ') AS nid, min(CAST(datainiciotarv AS DATE)) AS s FROM t_paciente GROUP BY 1),
j AS (SELECT l.*, (2020 - year(s)) * 12 + 2 - month(s) AS months_on_art FROM l LEFT JOIN st USING (nid))
SELECT nid, d AS vl_date, r AS vl_result,
       CASE WHEN r < 1000 THEN 'SUPPRESSED' WHEN r >= 1000 THEN 'NOT SUPPRESSED' END AS vl_status, months_on_art
FROM j WHERE d BETWEEN DATE '2019-02-10' AND DATE '2020-02-10' AND months_on_art >= 3
