-- Same nid, birth date and sex at several facilities, with whether a transfer was coded.
SELECT rtrim(nid, ' ') AS nid, CAST(datanasc AS DATE) AS birth_date, upper(trim(sexo)) AS sex,
       CAST(count(DISTINCT hdd) AS BIGINT) AS facilities,
       max(CASE WHEN upper(trim(codestado)) = 'TRANSFERIDO PARA' THEN 1 ELSE 0 END) AS transfer_coded
FROM t_paciente WHERE datanasc IS NOT NULL AND upper(trim(sexo)) IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT hdd) > 1
