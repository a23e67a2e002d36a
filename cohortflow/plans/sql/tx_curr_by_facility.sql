-- Records per facility code and outcome on 2019-12-21.
SELECT hdd, outcome, CAST(count(DISTINCT (nid, accessfilepath)) AS BIGINT) AS patients
FROM {{tx_curr_status}} GROUP BY ALL
