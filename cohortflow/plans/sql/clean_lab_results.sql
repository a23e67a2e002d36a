-- Lab rows kept after dropping undated, result-less (outside PCR), implausible VL and negative CD4 rows.
SELECT nid, accessfilepath, codexame, codparametro,
       CASE WHEN exam = 'CARGA VIRAL' AND r < 0 THEN 0.0 ELSE r END AS result,
       CASE WHEN exam = 'CARGA VIRAL' AND r < 0 THEN 1 ELSE 0 END AS below_detection,
       d AS test_date, request_date
FROM {{_labs}}
WHERE d IS NOT NULL
  AND NOT (r IS NULL AND coalesce(exam, '') <> 'PCR')
  AND NOT (exam = 'CARGA VIRAL' AND r >= 10000000)
  AND NOT (exam = 'CD4' AND r < 0)
