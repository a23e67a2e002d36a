-- Scheduled-30 status of every record on the 21st of each month, June 2018 to June 2019.
WITH dates AS (SELECT CAST(DATE '2018-06-21' + to_months(i) AS DATE) AS ev FROM range(0, 13) t(i)),
pk AS (SELECT rtrim(nid, ' ') AS nid, accessfilepath, CAST(datatarv AS DATE) AS d, CAST(dataproxima AS DATE) AS nd
       FROM t_tarv),
cs AS (SELECT rtrim(nid, ' ') AS nid, accessfilepath, CAST(dataseguimento AS DATE) AS d,
              CAST(dataproximaconsulta AS DATE) AS nd FROM t_seguimento),
lp AS (SELECT nid, accessfilepath, ev, d AS p, nd AS np FROM (
         SELECT pk.*, dates.ev, row_number() OVER (PARTITION BY nid, accessfilepath, ev
                                                   ORDER BY d DESC, nd DESC NULLS LAST) AS rn
         FROM pk JOIN dates ON pk.d <= dates.ev) WHERE rn = 1),
lc AS (SELECT nid, accessfilepath, ev, d AS c, nd AS nc FROM (
         SELECT cs.*, dates.ev, row_number() OVER (PARTITION BY nid, accessfilepath, ev
                                                   ORDER BY d DESC, nd DESC NULLS LAST) AS rn
         FROM cs JOIN dates ON cs.d <= dates.ev) WHERE rn = 1),
b AS (SELECT p.*, dates.ev, lp.p, lp.np, lc.c, lc.nc, CASE WHEN lp.p IS NOT NULL THEN dates.ev END AS e,
             CASE upper(trim(p.code)) WHEN 'ABANDONO' THEN 'Abandon' WHEN 'SUSPENDER TRATAMENTO' THEN 'ART Suspend'
                  WHEN 'TRANSFERIDO PARA' THEN 'Transferred Out' WHEN 'OBITOU' THEN 'Dead' WHEN 'OBITO' THEN 'Dead' END AS label
      FROM {{_patient_rows}} p CROSS JOIN dates
      LEFT JOIN lp ON lp.nid = p.nid AND lp.accessfilepath = p.accessfilepath AND lp.ev = dates.ev
      LEFT JOIN lc ON lc.nid = p.nid AND lc.accessfilepath = p.accessfilepath AND lc.ev = dates.ev),
a AS (SELECT *, COALESCE(dataabertura IS NOT NULL AND np IS NOT NULL AND nc IS NOT NULL AND s < e
                         AND (nc >= e - 30 OR (np >= e - 30 AND (x IS NULL OR x > e OR (x < p AND x < c)))), FALSE) AS active
      FROM b)
SELECT nid, accessfilepath, ev AS eval_date, p AS last_pickup, np AS next_pickup, c AS last_consultation,
       nc AS next_consultation, CASE WHEN active THEN 'Active' ELSE 'Not Active' END AS status,
       CASE WHEN NOT active AND code IS NOT NULL AND x <= e THEN label
            WHEN NOT active AND code IS NULL THEN 'LTFU'
            WHEN active THEN 'Active'
            WHEN (x > ev OR x IS NULL) AND (np < ev - 30 OR nc < ev - 30) THEN 'LTFU'
            WHEN NOT active AND code IS NOT NULL AND x <= ev AND (p < ev OR c < ev) THEN label END AS outcome
FROM a
