-- Status and six-month eligibility counts per named facility.
WITH fac AS (SELECT hdd, accessfilepath,
                    CASE WHEN count(DISTINCT trim(designacao)) = 1 THEN max(trim(designacao)) END AS facility
             FROM t_hdd GROUP BY 1, 2)
SELECT facility, status, CAST(count(*) AS BIGINT) AS patients,
       CAST(sum(CASE WHEN version_1 = 'eligible' THEN 1 ELSE 0 END) AS BIGINT) AS eligible_v1,
       CAST(sum(CASE WHEN version_2 = 'eligible' THEN 1 ELSE 0 END) AS BIGINT) AS eligible_v2,
       CAST(sum(CASE WHEN final = 'eligible' THEN 1 ELSE 0 END) AS BIGINT) AS eligible_final
FROM {{eligible_6mdd}} e LEFT JOIN fac USING (hdd, accessfilepath) GROUP BY ALL
