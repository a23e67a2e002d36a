-- Observation rows with the measure their name stands for (case, accents and blanks ignored).
SELECT rtrim(nid, ' ') AS nid, accessfilepath, CAST(data AS DATE) AS obs_date, valor AS value,
       CASE WHEN upper(trim(strip_accents(codobservacao))) IN ('PESO', 'PESO-CRIANCA') THEN 'weight'
            WHEN upper(trim(strip_accents(codobservacao))) IN
                 ('ALTURA', 'ESTATURA', 'ALTURA (CM)', 'ALTURA DA CRIANCA', 'ALTURA-CRIANCA') THEN 'height'
            WHEN upper(trim(strip_accents(codobservacao))) = 'IMC' THEN 'bmi' END AS measure
FROM t_observacaopaciente
