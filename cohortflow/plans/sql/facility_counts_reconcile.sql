-- Eligible records per facility in the older and newer run; new facilities kept, larger count on a match.
WITH fac AS (SELECT hdd, accessfilepath, max(upper(trim(designacao))) AS facility FROM t_hdd GROUP BY 1, 2),
o AS (SELECT facility, CAST(count(DISTINCT (nid, accessfilepath)) AS BIGINT) AS c
      FROM {{_eligible_3mdd_20190621}} e LEFT JOIN fac USING (hdd, accessfilepath)
      WHERE eligible = 'Eligible' GROUP BY facility),
n AS (SELECT facility, CAST(count(DISTINCT (nid, accessfilepath)) AS BIGINT) AS c
      FROM {{eligible_3mdd}} e LEFT JOIN fac USING (hdd, accessfilepath)
      WHERE eligible = 'Eligible' GROUP BY facility)
SELECT coalesce(o.facility, n.facility) AS facility, o.c AS old_count, n.c AS new_count,
       CASE WHEN o.c IS NULL THEN n.c WHEN n.c IS NULL THEN o.c WHEN n.c > o.c THEN n.c ELSE o.c END AS count,
       CASE WHEN o.facility IS NOT NULL AND n.facility IS NOT NULL THEN 'both'
            WHEN o.c IS NOT NULL AND n.c IS NOT NULL THEN 'both'
            WHEN o.c IS NOT NULL THEN 'old' ELSE 'new' END AS origin
FROM o FULL JOIN n ON o.facility IS NOT DISTINCT FROM n.facility
