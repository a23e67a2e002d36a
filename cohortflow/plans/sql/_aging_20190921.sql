-- Aging snapshot rows on 2019-09-21 with the last pickup.
WITH a AS (
  SELECT *, COALESCE(dataabertura IS NOT NULL AND s2 < e
                     AND (nc >= e - 28 OR (np >= e - 28 AND (x IS NULL OR x > e OR x < p OR x < c))), FALSE) AS active,
         (year(ev) - year(datanasc)) * 12 + month(ev) - month(datanasc) AS m
  FROM {{_inputs_20190921_revised}} WHERE s >= DATE '2012-01-01')
SELECT nid, accessfilepath, hdd,
       CASE WHEN upper(trim(sexo)) IN ('F', 'M') THEN upper(trim(sexo)) END AS sex,
       CASE WHEN m IS NULL OR m < 0 THEN NULL WHEN m < 12 THEN '0-11 mths' WHEN m < 60 THEN '1-4'
            WHEN m < 480 THEN CAST(5 * (m // 60) AS VARCHAR) || '-' || CAST(5 * (m // 60) + 4 AS VARCHAR)
            ELSE '40+' END AS age_band,
       s2 AS art_start, p AS last_pickup,
       CASE WHEN active THEN 'Active' ELSE 'Not Active' END AS status,
       CASE WHEN NOT active AND code IS NOT NULL AND x <= e AND x >= p AND x >= c THEN label
            WHEN NOT active AND code IS NULL THEN 'LTFU'
            WHEN (NOT active AND x < p) OR x < c THEN 'LTFU'
            WHEN active THEN 'Active'
            WHEN (x > ev OR x IS NULL) AND (np < ev - 28 OR nc < ev - 28) THEN 'LTFU'
            WHEN NOT active AND code IS NOT NULL AND x <= ev AND (p < ev OR c < ev) THEN label END AS outcome
FROM a
