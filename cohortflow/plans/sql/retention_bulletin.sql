-- Bulletin retention at 6, 12 and 18 months for the 2017 start cohort.
WITH pat AS (SELECT * FROM {{_patient_rows}} WHERE year(s) = 2017),
coh AS (SELECT pat.* FROM pat
        WHERE (SELECT min(CAST(t.datatarv AS DATE)) FROM t_tarv t
               WHERE rtrim(t.nid, ' ') = pat.nid AND t.accessfilepath = pat.accessfilepath
                 AND CAST(t.datatarv AS DATE) <= DATE '2018-12-31') <= CAST(pat.s + INTERVAL 6 MONTH AS DATE)),
ent AS (SELECT coh.*, m.months, CAST(coh.s + to_months(m.months) AS DATE) AS o
        FROM coh CROSS JOIN (VALUES (6), (12), (18)) m(months)),
pk AS (SELECT ent.nid, ent.accessfilepath, ent.months, CAST(t.datatarv AS DATE) AS p, CAST(t.dataproxima AS DATE) AS np
       FROM ent JOIN t_tarv t ON rtrim(t.nid, ' ') = ent.nid AND t.accessfilepath = ent.accessfilepath
       WHERE CAST(t.datatarv AS DATE) <= ent.o),
lp AS (SELECT nid, accessfilepath, months, p, np FROM (
         SELECT *, row_number() OVER (PARTITION BY nid, accessfilepath, months ORDER BY
           CASE WHEN months = 6 THEN p END DESC NULLS LAST, np DESC NULLS LAST, p DESC) AS rn FROM pk) WHERE rn = 1),
cs AS (SELECT ent.nid, ent.accessfilepath, ent.months, CAST(v.dataseguimento AS DATE) AS c,
              CAST(v.dataproximaconsulta AS DATE) AS nc
       FROM ent JOIN t_seguimento v ON rtrim(v.nid, ' ') = ent.nid AND v.accessfilepath = ent.accessfilepath
       WHERE CAST(v.dataseguimento AS DATE) <= ent.o),
lc AS (SELECT nid, accessfilepath, months, c, nc FROM (
         SELECT *, row_number() OVER (PARTITION BY nid, accessfilepath, months ORDER BY c DESC, nc DESC NULLS LAST) AS rn
         FROM cs) WHERE rn = 1),
j AS (SELECT ent.*, lp.p, lp.np, lc.c, lc.nc FROM ent
      LEFT JOIN lp USING (nid, accessfilepath, months) LEFT JOIN lc USING (nid, accessfilepath, months)),
st AS (SELECT *, CASE
         WHEN o > DATE '2020-02-10' THEN 'Not Evaluated'
         WHEN (p > CAST(o - INTERVAL 3 MONTH AS DATE) OR c > CAST(o - INTERVAL 3 MONTH AS DATE)
               OR nc > CAST(o - INTERVAL 3 MONTH AS DATE) OR np > CAST(o - INTERVAL 2 MONTH AS DATE))
              AND (x IS NULL OR x < p OR x < c OR x > o) THEN 'Retained'
         ELSE 'Not Retained' END AS retained_status FROM j)
SELECT nid, accessfilepath, CAST(months AS INTEGER) AS months, s AS art_start, o AS outcome_date,
       p AS last_pickup, np AS next_pickup, c AS last_consultation, nc AS next_consultation, retained_status,
       CASE WHEN retained_status <> 'Not Retained' THEN retained_status
            WHEN x < o AND upper(trim(code)) = 'TRANSFERIDO PARA' THEN 'Transferred Out'
            WHEN x < o AND upper(trim(code)) IN ('OBITOU', 'OBITO') THEN 'Dead'
            ELSE 'LTFU' END AS outcome
FROM st
