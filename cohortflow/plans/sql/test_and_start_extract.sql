-- Diagnosis and ART start per patient in the province since 2015-10-01.
SELECT DISTINCT rtrim(p.nid, ' ') AS nid, p.accessfilepath,
       CASE WHEN upper(trim(p.sexo)) IN ('F', 'M') THEN upper(trim(p.sexo)) END AS sex, p.idade AS age,
       CAST(p.datanasc AS DATE) AS birth_date, CAST(p.datadiagnostico AS DATE) AS diagnosis,
       CAST(p.datainiciotarv AS DATE) AS art_start, trim(h.designacao) AS facility,
       date_diff('day', CAST(p.datadiagnostico AS DATE), CAST(p.datainiciotarv AS DATE)) AS days_to_start
FROM t_paciente p JOIN t_hdd h ON h.hdd = p.hdd AND h.accessfilepath = p.accessfilepath
WHERE CAST(p.datadiagnostico AS DATE) >= DATE '2015-10-01' AND upper(trim(strip_accents(h.provincia))) = 'MONTEZIA'
