-- Older definition on 2019-12-21 for starts since 2012 with a pickup by the date.
WITH a AS (
  SELECT *, COALESCE(s < ev AND (c >= ev - 30 OR np >= ev
                     OR (p >= ev - 30 AND (x IS NULL OR x > ev OR (x < ev AND x < p)))), FALSE) AS active
  FROM {{_inputs_20191221}} WHERE s >= DATE '2012-01-01' AND p IS NOT NULL)
SELECT nid, accessfilepath, p AS last_pickup, np AS next_pickup, c AS last_consultation, x AS exit_date,
       CASE WHEN active THEN 'Active' ELSE 'Not Active' END AS status,
       CASE WHEN active THEN 'Active'
            WHEN x < ev AND upper(trim(code)) = 'TRANSFERIDO PARA' THEN 'Transferred Out'
            WHEN x < ev AND upper(trim(code)) IN ('OBITOU', 'OBITO') THEN 'Dead'
            ELSE 'LTFU' END AS outcome
FROM a
