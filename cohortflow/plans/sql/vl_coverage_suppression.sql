-- Per facility on 2019-12-21: active records, those with a viral load in the past year, suppressed ones.
WITH a AS (SELECT nid, accessfilepath, hdd FROM {{tx_curr_status}} WHERE status = 'Active'),
v AS (SELECT nid, accessfilepath, r FROM (
        SELECT nid, accessfilepath, r, row_number() OVER (PARTITION BY nid, accessfilepath ORDER BY d DESC, r DESC) AS rn
        FROM {{_labs}} WHERE exam = 'CARGA VIRAL' AND r IS NOT NULL
          AND d > DATE '2018-12-21' AND d <= DATE '2019-12-21') WHERE rn = 1),
j AS (SELECT a.*, v.r FROM a LEFT JOIN v USING (nid, accessfilepath))
SELECT hdd, CAST(count(DISTINCT (nid, accessfilepath)) AS BIGINT) AS active,
       CAST(count(DISTINCT CASE WHEN r IS NOT NULL THEN (nid, accessfilepath) END) AS BIGINT) AS with_vl,
       CAST(count(DISTINCT CASE WHEN r < 1000 THEN (nid, accessfilepath) END) AS BIGINT) AS suppressed,
       count(DISTINCT CASE WHEN r IS NOT NULL THEN (nid, accessfilepath) END)::DOUBLE
         / count(DISTINCT (nid, accessfilepath)) AS coverage,
       CASE WHEN count(DISTINCT CASE WHEN r IS NOT NULL THEN (nid, accessfilepath) END) > 0
            THEN count(DISTINCT CASE WHEN r < 1000 THEN (nid, accessfilepath) END)::DOUBLE
                 / count(DISTINCT CASE WHEN r IS NOT NULL THEN (nid, accessfilepath) END) END AS suppression
FROM j GROUP BY hdd
