-- nids with more than one birth date, sex or initiation age.
WITH g AS (
  SELECT rtrim(nid, ' ') AS nid,
         CAST(count(DISTINCT CAST(datanasc AS DATE)) AS BIGINT) AS birth_date,
         CAST(count(DISTINCT upper(trim(sexo))) AS BIGINT) AS sex,
         CAST(count(DISTINCT idade) AS BIGINT) AS initiation_age
  FROM t_paciente GROUP BY 1)
SELECT nid, 'birth_date' AS attribute, birth_date AS "values" FROM g WHERE birth_date > 1
UNION ALL SELECT nid, 'sex', sex FROM g WHERE sex > 1
UNION ALL SELECT nid, 'initiation_age', initiation_age FROM g WHERE initiation_age > 1
