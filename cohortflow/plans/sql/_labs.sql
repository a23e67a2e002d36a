-- Lab rows with trimmed nid, dates and normalised codes.
SELECT rtrim(nid, ' ') AS nid, accessfilepath, codexame, codparametro, upper(trim(codexame)) AS exam,
       upper(trim(codparametro)) AS param, resultado AS r, CAST(dataresultado AS DATE) AS d,
       CAST(datapedido AS DATE) AS request_date
FROM t_resultadoslaboratorio
