-- Adherence over each record's latest six pickups (copies once), scored against the previous next date.
WITH t AS (
  SELECT DISTINCT rtrim(nid, ' ') AS nid, accessfilepath, idtarv, CAST(datatarv AS DATE) AS d,
         CAST(dataproxima AS DATE) AS nd
  FROM t_tarv),
r AS (
  SELECT *, row_number() OVER (PARTITION BY nid, accessfilepath
                               ORDER BY d DESC, nd DESC NULLS LAST, idtarv DESC NULLS LAST) AS rk
  FROM t),
s AS (
  SELECT r.nid, r.accessfilepath, r.rk,
         CASE WHEN prev.nd IS NULL THEN NULL WHEN r.d - prev.nd <= 5 THEN 1 ELSE 0 END AS score
  FROM r LEFT JOIN r AS prev
    ON prev.nid = r.nid AND prev.accessfilepath = r.accessfilepath AND prev.rk = r.rk + 1
  WHERE r.rk <= 6)
SELECT nid, accessfilepath, CAST(count(score) AS INTEGER) AS pickups_scored,
       CAST(sum(score) AS INTEGER) AS score,
       CASE WHEN count(score) = 0 THEN NULL WHEN sum(score) = 6 THEN 'aderiu' ELSE 'nao aderiu' END AS adherence
FROM s GROUP BY nid, accessfilepath
