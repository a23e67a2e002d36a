-- Statuses on 2019-09-21 and 2019-12-21 paired per (nid, hdd), with months on ART at both dates.
WITH s1 AS (SELECT * FROM {{_inputs_20190921_status}}), s2 AS (SELECT * FROM {{tx_curr_status}}),
p1 AS (SELECT nid, hdd, max(CASE WHEN status = 'Active' THEN 1 ELSE 0 END) = 1 AS a1, min(art_start) AS st1
       FROM s1 GROUP BY nid, hdd),
p2 AS (SELECT nid, hdd, max(CASE WHEN status = 'Active' THEN 1 ELSE 0 END) = 1 AS a2, min(art_start) AS st2
       FROM s2 GROUP BY nid, hdd),
j AS (SELECT coalesce(p1.nid, p2.nid) AS nid, coalesce(p1.hdd, p2.hdd) AS hdd, a1, a2, st1, st2
      FROM p1 FULL JOIN p2 ON p1.nid = p2.nid AND p1.hdd IS NOT DISTINCT FROM p2.hdd)
SELECT nid, hdd, CASE WHEN a1 THEN 'Active' WHEN NOT a1 THEN 'Not Active' END AS status_1,
       CASE WHEN a2 THEN 'Active' WHEN NOT a2 THEN 'Not Active' END AS status_2,
       CASE WHEN coalesce(a1, FALSE) AND NOT coalesce(a2, FALSE) THEN 'Dropped Out'
            WHEN coalesce(a2, FALSE) THEN 'Active' ELSE 'Not Active' END AS pair_status,
       CASE WHEN st1 < DATE '2019-09-21' THEN (2019 - year(st1)) * 12 + 9 - month(st1) END AS months_on_art_1,
       CASE WHEN st2 < DATE '2019-12-21' THEN (2019 - year(st2)) * 12 + 12 - month(st2) END AS months_on_art_2
FROM j
