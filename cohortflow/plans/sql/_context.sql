-- Patient context per record: facility code, sex, birth date and recorded start.
SELECT nid, accessfilepath, hdd, CASE WHEN upper(trim(sexo)) IN ('F', 'M') THEN upper(trim(sexo)) END AS sex,
       datanasc AS birth_date, s AS art_start
FROM {{_patient_rows}}
