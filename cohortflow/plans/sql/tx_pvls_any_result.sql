-- Each suppression status a nid had in the year up to 2019-12-21, with its latest date.
SELECT rtrim(nid, ' ') AS nid,
       CASE WHEN resultado < 1000 THEN 'SUPPRESSED' ELSE 'NOT SUPPRESSED' END AS vl_status,
       max(CAST(dataresultado AS DATE)) AS last_date
FROM t_resultadoslaboratorio
WHERE upper(trim(codexame)) = 'CARGA VIRAL' AND resultado IS NOT NULL
  AND CAST(dataresultado AS DATE) > DATE '2018-12-21' AND CAST(dataresultado AS DATE) <= DATE '2019-12-21'
GROUP BY 1, 2
