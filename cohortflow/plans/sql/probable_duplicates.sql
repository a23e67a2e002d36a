-- Several nids sharing facility, start, birth date, sex and last pickup.
WITH m AS (SELECT rtrim(nid, ' ') AS nid, accessfilepath, max(CAST(datatarv AS DATE)) AS max_pickup
           FROM t_tarv GROUP BY 1, 2),
k AS (SELECT p.nid, p.hdd, p.s AS art_start, p.datanasc AS birth_date, upper(trim(p.sexo)) AS sex, m.max_pickup
      FROM {{_patient_rows}} p LEFT JOIN m USING (nid, accessfilepath))
SELECT hdd, art_start, birth_date, sex, max_pickup, CAST(count(DISTINCT nid) AS BIGINT) AS nids
FROM k WHERE hdd IS NOT NULL AND art_start IS NOT NULL AND birth_date IS NOT NULL AND sex IS NOT NULL
         AND max_pickup IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT nid) > 1
