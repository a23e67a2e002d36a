-- Six-month eligibility on 2019-12-21 in three versions.
WITH s AS (SELECT * FROM {{tx_curr_status}}),
pair AS (SELECT nid, hdd, max(CASE WHEN status = 'Active' THEN 1 ELSE 0 END) AS act FROM s GROUP BY nid, hdd),
pop AS (SELECT p.* FROM {{_patient_rows}} p SEMI JOIN s ON s.nid = p.nid AND s.accessfilepath = p.accessfilepath
                                                        AND s.last_pickup IS NOT NULL),
j AS (SELECT pop.nid, pop.accessfilepath, pop.hdd, f.*, a.adherence, coalesce(pair.act, 0) = 1 AS active,
             2019 - year(pop.datanasc) > 14 AND (2019 - year(pop.s)) * 12 + 12 - month(pop.s) >= 12
             AND a.adherence = 'aderiu' AND coalesce(f.isoniazid, 0) = 0 AND coalesce(f.who_3_4, 0) = 0
             AND coalesce(f.preg_bf, 0) = 0 AND coalesce(f.in_group, 0) = 0 AS base
      FROM pop
      LEFT JOIN {{clinical_flags_6mdd}} f ON f.nid = pop.nid AND f.accessfilepath = pop.accessfilepath
      LEFT JOIN {{pickup_adherence}} a ON a.nid = pop.nid AND a.accessfilepath = pop.accessfilepath
      LEFT JOIN pair ON pair.nid = pop.nid AND pair.hdd = pop.hdd),
v AS (SELECT *, coalesce(base AND (last_vl <= 1000 OR (cd4_last >= 350 AND cd4_second >= 350)), FALSE) AS v1,
             coalesce(base AND (last_vl <= 1000 OR (last_vl IS NULL AND (cd4_last >= 350 OR cd4_second >= 350))), FALSE) AS v2
      FROM j)
SELECT nid, accessfilepath, hdd, CASE WHEN active THEN 'Active' ELSE 'Not Active' END AS status,
       CASE WHEN v1 THEN 'eligible' ELSE 'not eligible' END AS version_1,
       CASE WHEN v2 THEN 'eligible' ELSE 'not eligible' END AS version_2,
       CASE WHEN v2 AND active THEN 'eligible' ELSE 'not eligible' END AS final
FROM v
