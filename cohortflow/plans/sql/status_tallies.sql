-- Records and patient numbers by outcome, sex and age band on 2019-12-21.
SELECT outcome, sex, age_band, CAST(count(DISTINCT (nid, accessfilepath)) AS BIGINT) AS patients,
       CAST(count(DISTINCT nid) AS BIGINT) AS distinct_nid
FROM {{aging_snapshot}} GROUP BY ALL
