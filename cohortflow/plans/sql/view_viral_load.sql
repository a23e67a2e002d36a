-- Viral-load rows with patient context and suppression class.
SELECT l.nid, l.accessfilepath, hdd, sex, birth_date, art_start, d AS test_date, request_date, r AS result,
       codparametro AS parameter,
       CASE WHEN r < 1000 THEN 'SUPPRESSED' WHEN r >= 1000 THEN 'NOT SUPPRESSED' END AS vl_status
FROM {{_labs}} l LEFT JOIN {{_context}} c USING (nid, accessfilepath) WHERE exam = 'CARGA VIRAL'
