-- Rows read, loaded and quarantined per table for the 2020-03-20 snapshot.
SELECT 't_paciente' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE NOT coalesce((nid IS NULL OR trim(nid) = ''), FALSE)) AS BIGINT) AS rows_loaded,
       CAST(count(*) FILTER (WHERE coalesce((nid IS NULL OR trim(nid) = ''), FALSE)) AS BIGINT) AS rows_quarantined
FROM t_paciente
UNION ALL
SELECT 't_hdd' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE NOT coalesce(FALSE, FALSE)) AS BIGINT) AS rows_loaded,
       CAST(count(*) FILTER (WHERE coalesce(FALSE, FALSE)) AS BIGINT) AS rows_quarantined
FROM t_hdd
UNION ALL
SELECT 't_tarv' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE NOT coalesce((nid IS NULL OR trim(nid) = '') OR (CAST(datatarv AS DATE) > DATE '2020-03-20'), FALSE)) AS BIGINT) AS rows_loaded,
       CAST(count(*) FILTER (WHERE coalesce((nid IS NULL OR trim(nid) = '') OR (CAST(datatarv AS DATE) > DATE '2020-03-20'), FALSE)) AS BIGINT) AS rows_quarantined
FROM t_tarv
UNION ALL
SELECT 't_seguimento' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE NOT coalesce((nid IS NULL OR trim(nid) = '') OR (CAST(dataseguimento AS DATE) > DATE '2020-03-20'), FALSE)) AS BIGINT) AS rows_loaded,
       CAST(count(*) FILTER (WHERE coalesce((nid IS NULL OR trim(nid) = '') OR (CAST(dataseguimento AS DATE) > DATE '2020-03-20'), FALSE)) AS BIGINT) AS rows_quarantined
FROM t_seguimento
UNION ALL
SELECT 't_resultadoslaboratorio' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE NOT coalesce((nid IS NULL OR trim(nid) = '') OR (CAST(dataresultado AS DATE) > DATE '2020-03-20'), FALSE)) AS BIGINT) AS rows_loaded,
       CAST(count(*) FILTER (WHERE coalesce((nid IS NULL OR trim(nid) = '') OR (CAST(dataresultado AS DATE) > DATE '2020-03-20'), FALSE)) AS BIGINT) AS rows_quarantined
FROM t_resultadoslaboratorio
UNION ALL
SELECT 't_observacaopaciente' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE NOT coalesce((nid IS NULL OR trim(nid) = '') OR (CAST(data AS DATE) > DATE '2020-03-20'), FALSE)) AS BIGINT) AS rows_loaded,
       CAST(count(*) FILTER (WHERE coalesce((nid IS NULL OR trim(nid) = '') OR (CAST(data AS DATE) > DATE '2020-03-20'), FALSE)) AS BIGINT) AS rows_quarantined
FROM t_observacaopaciente
UNION ALL
SELECT 't_adulto' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE NOT coalesce((nid IS NULL OR trim(nid) = ''), FALSE)) AS BIGINT) AS rows_loaded,
       CAST(count(*) FILTER (WHERE coalesce((nid IS NULL OR trim(nid) = ''), FALSE)) AS BIGINT) AS rows_quarantined
FROM t_adulto
UNION ALL
SELECT 't_gaac' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE NOT coalesce(FALSE, FALSE)) AS BIGINT) AS rows_loaded,
       CAST(count(*) FILTER (WHERE coalesce(FALSE, FALSE)) AS BIGINT) AS rows_quarantined
FROM t_gaac
UNION ALL
SELECT 't_gaac_actividades' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE NOT coalesce((nid IS NULL OR trim(nid) = '') OR (CAST(datainscricao AS DATE) > DATE '2020-03-20'), FALSE)) AS BIGINT) AS rows_loaded,
       CAST(count(*) FILTER (WHERE coalesce((nid IS NULL OR trim(nid) = '') OR (CAST(datainscricao AS DATE) > DATE '2020-03-20'), FALSE)) AS BIGINT) AS rows_quarantined
FROM t_gaac_actividades
UNION ALL
SELECT 't_buscaactiva' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE NOT coalesce((nid IS NULL OR trim(nid) = '') OR (CAST(datacomecoufaltar AS DATE) > DATE '2020-03-20'), FALSE)) AS BIGINT) AS rows_loaded,
       CAST(count(*) FILTER (WHERE coalesce((nid IS NULL OR trim(nid) = '') OR (CAST(datacomecoufaltar AS DATE) > DATE '2020-03-20'), FALSE)) AS BIGINT) AS rows_quarantined
FROM t_buscaactiva
UNION ALL
SELECT 't_tratamentoseguimento' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE NOT coalesce((nid IS NULL OR trim(nid) = '') OR (CAST(data AS DATE) > DATE '2020-03-20'), FALSE)) AS BIGINT) AS rows_loaded,
       CAST(count(*) FILTER (WHERE coalesce((nid IS NULL OR trim(nid) = '') OR (CAST(data AS DATE) > DATE '2020-03-20'), FALSE)) AS BIGINT) AS rows_quarantined
FROM t_tratamentoseguimento
UNION ALL
SELECT 'mdd_enrolment_extract' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE NOT coalesce((nid IS NULL OR trim(nid) = ''), FALSE)) AS BIGINT) AS rows_loaded,
       CAST(count(*) FILTER (WHERE coalesce((nid IS NULL OR trim(nid) = ''), FALSE)) AS BIGINT) AS rows_quarantined
FROM mdd_enrolment_extract
