-- PCR rows with patient context; the result is the parameter text.
SELECT l.nid, l.accessfilepath, hdd, sex, birth_date, art_start, d AS test_date, param AS pcr_result
FROM {{_labs}} l LEFT JOIN {{_context}} c USING (nid, accessfilepath)
WHERE exam = 'PCR'
