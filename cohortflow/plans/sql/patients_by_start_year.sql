-- Distinct patient records with province and start year, starts from 2015.
SELECT DISTINCT rtrim(p.nid, ' ') AS nid, p.accessfilepath, trim(h.provincia) AS province,
       CAST(year(CAST(p.datainiciotarv AS DATE)) AS INTEGER) AS start_year
FROM t_paciente p JOIN t_hdd h ON h.hdd = p.hdd AND h.accessfilepath = p.accessfilepath
WHERE year(CAST(p.datainiciotarv AS DATE)) >= 2015
