-- Folded district and its single folded province in t_hdd (NULL when several).
SELECT upper(trim(strip_accents(distrito))) AS district,
       CASE WHEN count(DISTINCT upper(trim(strip_accents(provincia)))) = 1
            THEN max(upper(trim(strip_accents(provincia)))) END AS fill
FROM t_hdd WHERE distrito IS NOT NULL GROUP BY 1
