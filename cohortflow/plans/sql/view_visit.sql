-- ALT, BMI and absolute CD4 aligned per record and date.
WITH m AS (
  SELECT nid, accessfilepath, d AS visit_date, 'alt' AS k, r AS v FROM {{_labs}}
  WHERE exam = 'ALT' AND param IS NULL AND d IS NOT NULL
  UNION ALL
  SELECT nid, accessfilepath, d, 'cd4', r FROM {{_labs}}
  WHERE exam = 'CD4' AND param = 'ABSOLUTO' AND d IS NOT NULL
  UNION ALL
  SELECT nid, accessfilepath, obs_date, 'bmi', value FROM {{_observations}}
  WHERE measure = 'bmi' AND obs_date IS NOT NULL)
SELECT nid, accessfilepath, visit_date, max(CASE WHEN k = 'alt' THEN v END) AS alt,
       max(CASE WHEN k = 'bmi' THEN v END) AS bmi, max(CASE WHEN k = 'cd4' THEN v END) AS cd4
FROM m GROUP BY nid, accessfilepath, visit_date
