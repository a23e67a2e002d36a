-- ALT rows with no parameter, with patient context.
SELECT l.nid, l.accessfilepath, hdd, sex, birth_date, art_start, d AS test_date, r AS result
FROM {{_labs}} l LEFT JOIN {{_context}} c USING (nid, accessfilepath)
WHERE exam = 'ALT' AND param IS NULL
