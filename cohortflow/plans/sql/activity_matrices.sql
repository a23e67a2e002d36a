-- Per record and monthly period from 2018-05-21: start, exit, pickup, scheduled pickup, consultation.
WITH per AS (SELECT i AS period, CAST(DATE '2018-05-21' + to_months(i) AS DATE) AS ps,
                    CAST(DATE '2018-05-21' + to_months(i + 1) AS DATE) AS pe FROM range(1, 14) t(i)),
ev AS (SELECT rtrim(nid, ' ') AS nid, accessfilepath, CAST(datatarv AS DATE) AS d, 'p' AS k FROM t_tarv
       UNION ALL SELECT rtrim(nid, ' '), accessfilepath, CAST(dataproxima AS DATE), 'n' FROM t_tarv
       UNION ALL SELECT rtrim(nid, ' '), accessfilepath, CAST(dataseguimento AS DATE), 'c' FROM t_seguimento),
f AS (SELECT ev.nid, ev.accessfilepath, per.period, max(CASE WHEN k = 'p' THEN 1 ELSE 0 END) AS pickup,
             max(CASE WHEN k = 'n' THEN 1 ELSE 0 END) AS next_pickup,
             max(CASE WHEN k = 'c' THEN 1 ELSE 0 END) AS consultation
      FROM ev JOIN per ON ev.d >= per.ps AND ev.d < per.pe GROUP BY ALL)
SELECT p.nid, p.accessfilepath, CAST(per.period AS INTEGER) AS period, per.ps AS period_start,
       CASE WHEN p.s >= per.ps AND p.s < per.pe THEN 1 ELSE 0 END AS initiated,
       CASE WHEN p.x >= per.ps AND p.x < per.pe THEN 1 ELSE 0 END AS exited,
       CASE WHEN p.x >= per.ps AND p.x < per.pe THEN trim(p.code) END AS exit_code,
       coalesce(f.pickup, 0) AS pickup, coalesce(f.next_pickup, 0) AS next_pickup,
       coalesce(f.consultation, 0) AS consultation
FROM {{_patient_rows}} p CROSS JOIN per
LEFT JOIN f ON f.nid = p.nid AND f.accessfilepath = p.accessfilepath AND f.period = per.period
