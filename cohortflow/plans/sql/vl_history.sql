-- Distinct dated viral-load results per nid with the rank of their test date and a failure label.
WITH r AS (
  SELECT DISTINCT rtrim(nid, ' ') AS nid, CAST(dataresultado AS DATE) AS test_date, resultado AS result
  FROM t_resultadoslaboratorio
  WHERE upper(trim(codexame)) = 'CARGA VIRAL' AND dataresultado IS NOT NULL)
SELECT nid, test_date, result,
       CAST(dense_rank() OVER (PARTITION BY nid ORDER BY test_date) AS INTEGER) AS sequence,
       CASE WHEN result < 1000 THEN 'NOT FAILED' WHEN result >= 1000 THEN 'FAILED' END AS label
FROM r
