-- Per record of t_tarv: latest pickup on or before 2019-12-21 and whether its next date is overdue.
WITH k AS (SELECT DISTINCT rtrim(nid, ' ') AS nid, accessfilepath FROM t_tarv),
l AS (SELECT nid, accessfilepath, d, nd FROM (
        SELECT rtrim(nid, ' ') AS nid, accessfilepath, CAST(datatarv AS DATE) AS d, CAST(dataproxima AS DATE) AS nd,
               row_number() OVER (PARTITION BY rtrim(nid, ' '), accessfilepath
                                  ORDER BY CAST(datatarv AS DATE) DESC, CAST(dataproxima AS DATE) DESC NULLS LAST) AS rn
        FROM t_tarv WHERE CAST(datatarv AS DATE) <= DATE '2019-12-21') WHERE rn = 1)
SELECT k.nid, k.accessfilepath, l.d AS last_pickup, l.nd AS next_pickup,
       date_diff('day', l.nd, DATE '2019-12-21') AS days_overdue,
       CASE WHEN l.nd IS NULL THEN NULL ELSE l.nd < DATE '2019-12-21' - 28 END AS overdue
FROM k LEFT JOIN l USING (nid, accessfilepath)
