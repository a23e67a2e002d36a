-- Patients with a last pickup in the fourth quarter of 2019 by geography, age, regimen and VL class.
WITH s AS (SELECT *, year(DATE '2019-12-31') - year(birth_date) AS age
           FROM {{patient_summary}} WHERE last_pickup BETWEEN DATE '2019-10-01' AND DATE '2019-12-31')
SELECT upper(trim(province)) AS province, upper(trim(district)) AS district,
       CASE WHEN age >= 0 AND age < 50 THEN CAST(5 * (age // 5) AS VARCHAR) || '-' || CAST(5 * (age // 5) + 4 AS VARCHAR)
            WHEN age > 50 THEN '50+' END AS age_band,
       CASE WHEN age < 15 THEN 'Peds' ELSE 'Adults' END AS age_group,
       upper(trim(last_regimen)) AS regimen,
       CASE WHEN last_vl < 1000 THEN 'SUPPRESSED' WHEN last_vl >= 1000 THEN 'NOT SUPPRESSED' END AS vl_class,
       CAST(count(DISTINCT nid) AS BIGINT) AS patients
FROM s GROUP BY ALL
