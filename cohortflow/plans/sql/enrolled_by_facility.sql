-- Enrolled patients per facility.
SELECT facility, CAST(sum(enrol_3m) AS BIGINT) AS enrolled_3m, CAST(sum(enrol_6m) AS BIGINT) AS enrolled_6m,
       CAST(count(*) AS BIGINT) AS rows
FROM {{enrolled_multimonth}} GROUP BY facility
