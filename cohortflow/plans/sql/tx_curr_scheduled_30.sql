-- Scheduled definition with 30 days' grace on 2019-06-21, both next dates required.
WITH a AS (
  SELECT *, COALESCE(dataabertura IS NOT NULL AND np IS NOT NULL AND nc IS NOT NULL AND s < e
                     AND (nc >= e - 30 OR (np >= e - 30 AND (x IS NULL OR x > e OR (x < p AND x < c)))),
                     FALSE) AS active,
         CASE upper(trim(code)) WHEN 'ABANDONO' THEN 'Abandon' WHEN 'SUSPENDER TRATAMENTO' THEN 'ART Suspend'
              WHEN 'TRANSFERIDO PARA' THEN 'Transferred Out' WHEN 'OBITOU' THEN 'Dead' WHEN 'OBITO' THEN 'Dead' END AS label
  FROM {{_inputs_20190621}})
SELECT nid, accessfilepath, p AS last_pickup, np AS next_pickup, c AS last_consultation, nc AS next_consultation,
       CASE WHEN active THEN 'Active' ELSE 'Not Active' END AS status,
       CASE WHEN NOT active AND code IS NOT NULL AND x <= e THEN label
            WHEN NOT active AND code IS NULL THEN 'LTFU'
            WHEN active THEN 'Active'
            WHEN (x > ev OR x IS NULL) AND (np < ev - 30 OR nc < ev - 30) THEN 'LTFU'
            WHEN NOT active AND code IS NOT NULL AND x <= ev AND (p < ev OR c < ev) THEN label END AS outcome
FROM a
