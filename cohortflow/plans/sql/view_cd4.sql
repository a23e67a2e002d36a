-- Absolute and percent CD4 rows with patient context.
SELECT l.nid, l.accessfilepath, hdd, sex, birth_date, art_start, param AS kind, d AS test_date, r AS result
FROM {{_labs}} l LEFT JOIN {{_context}} c USING (nid, accessfilepath)
WHERE exam = 'CD4' AND param IN ('ABSOLUTO', 'PERCENTUAL')
