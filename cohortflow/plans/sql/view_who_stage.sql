-- WHO stage at every consultation with patient context.
SELECT rtrim(s.nid, ' ') AS nid, s.accessfilepath, hdd, sex, birth_date, art_start,
       CAST(dataseguimento AS DATE) AS visit_date,
       CASE WHEN upper(trim(estadiooms)) <> '' THEN upper(trim(estadiooms)) END AS stage
FROM t_seguimento s LEFT JOIN {{_context}} c ON c.nid = rtrim(s.nid, ' ') AND c.accessfilepath = s.accessfilepath
