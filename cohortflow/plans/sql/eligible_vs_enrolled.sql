-- Eligible records beside enrolled counts per folded facility name.
WITH fac AS (SELECT hdd, accessfilepath, max(upper(trim(strip_accents(designacao)))) AS facility
             FROM t_hdd GROUP BY 1, 2),
el AS (SELECT facility, CAST(count(DISTINCT (nid, accessfilepath)) AS BIGINT) AS eligible
       FROM {{eligible_3mdd}} e LEFT JOIN fac USING (hdd, accessfilepath)
       WHERE eligible = 'Eligible' GROUP BY facility),
en AS (SELECT upper(trim(strip_accents(facility))) AS facility, enrolled_3m, enrolled_6m FROM {{enrolled_by_facility}})
SELECT coalesce(el.facility, en.facility) AS facility, el.eligible, en.enrolled_3m, en.enrolled_6m,
       CASE WHEN el.eligible IS NOT NULL AND en.enrolled_3m IS NOT NULL THEN 'both'
            WHEN el.eligible IS NOT NULL THEN 'eligible_only' ELSE 'enrolled_only' END AS origin
FROM el FULL JOIN en ON el.facility IS NOT DISTINCT FROM en.facility
