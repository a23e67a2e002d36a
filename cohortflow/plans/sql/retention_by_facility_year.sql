-- Retention counts and rate per facility and fiscal year of start, from the 12-month cohort.
SELECT hdd, fiscal_year,
       CAST(sum(CASE WHEN retained_status <> 'Not Evaluated' THEN 1 ELSE 0 END) AS BIGINT) AS evaluated,
       CAST(sum(CASE WHEN retained_status = 'Retained' THEN 1 ELSE 0 END) AS BIGINT) AS retained,
       CAST(sum(CASE WHEN outcome = 'LTFU' THEN 1 ELSE 0 END) AS BIGINT) AS ltfu,
       CAST(sum(CASE WHEN outcome = 'Dead' THEN 1 ELSE 0 END) AS BIGINT) AS dead,
       CAST(sum(CASE WHEN outcome = 'Transferred Out' THEN 1 ELSE 0 END) AS BIGINT) AS transferred_out,
       CASE WHEN sum(CASE WHEN retained_status <> 'Not Evaluated' THEN 1 ELSE 0 END) > 0
            THEN sum(CASE WHEN retained_status = 'Retained' THEN 1 ELSE 0 END)::DOUBLE
                 / sum(CASE WHEN retained_status <> 'Not Evaluated' THEN 1 ELSE 0 END) END AS retention_rate
FROM {{retention_12m_cohort}} GROUP BY hdd, fiscal_year
