-- Why the active count changed between 2019-09-21 and 2019-12-21, by sex and age band.
WITH a1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY nid ORDER BY (status = 'Active') DESC,
                                                         last_pickup DESC NULLS LAST, accessfilepath) AS rn
                           FROM {{_aging_20190921}}) WHERE rn = 1),
a2 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY nid ORDER BY (status = 'Active') DESC,
                                                    last_pickup DESC NULLS LAST, accessfilepath) AS rn
                      FROM {{_aging_20191221}}) WHERE rn = 1),
j AS (SELECT a1.sex AS sex_1, a1.age_band AS band_1, a1.status = 'Active' AS act1,
             a2.sex AS sex_2, a2.age_band AS band_2, a2.status = 'Active' AS act2, a2.outcome AS out2,
             a2.art_start AS start2
      FROM a1 FULL JOIN a2 ON a1.nid = a2.nid),
f AS (
  SELECT sex_1 AS sex, band_1 AS age_band, 'stayed' AS flow FROM j
  WHERE act1 AND act2 AND band_1 IS NOT DISTINCT FROM band_2
  UNION ALL SELECT sex_1, band_1, 'aged_out' FROM j WHERE act1 AND act2 AND band_1 IS DISTINCT FROM band_2
  UNION ALL SELECT sex_2, band_2, 'aged_in' FROM j WHERE act1 AND act2 AND band_1 IS DISTINCT FROM band_2
  UNION ALL SELECT sex_1, band_1,
         CASE WHEN out2 = 'Dead' THEN 'died' WHEN out2 IN ('LTFU', 'Abandon', 'ART Suspend') THEN 'lost'
              WHEN out2 = 'Transferred Out' THEN 'transferred' ELSE 'other' END
  FROM j WHERE coalesce(act1, FALSE) AND NOT coalesce(act2, FALSE)
  UNION ALL SELECT sex_2, band_2, CASE WHEN start2 > DATE '2019-09-21' THEN 'new' ELSE 'returned' END
  FROM j WHERE coalesce(act2, FALSE) AND NOT coalesce(act1, FALSE))
SELECT sex, age_band, flow, CAST(count(*) AS BIGINT) AS nids FROM f GROUP BY ALL
