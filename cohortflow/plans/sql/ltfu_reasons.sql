-- Tracing records from 2017-09-21 to 2019-09-20 with translated reasons, age, months on ART and fiscal quarter.
WITH b AS (SELECT rtrim(nid, ' ') AS nid, accessfilepath, CAST(datacomecoufaltar AS DATE) AS d,
                  upper(trim(codmotivoabandono)) AS reason_code, codreferencia
           FROM t_buscaactiva
           WHERE CAST(datacomecoufaltar AS DATE) BETWEEN DATE '2017-09-21' AND DATE '2019-09-20')
SELECT b.nid, b.accessfilepath, p.hdd,
       CASE WHEN upper(trim(p.sexo)) IN ('F', 'M') THEN upper(trim(p.sexo)) END AS sex,
       year(b.d) - year(p.datanasc) AS age, p.s AS art_start,
       (year(b.d) - year(p.s)) * 12 + month(b.d) - month(p.s) AS months_on_art,
       b.d AS ltfu_date, CAST(year(b.d) AS INTEGER) AS ltfu_year,
       CAST(year(b.d) + CASE WHEN month(b.d) > 9 OR (month(b.d) = 9 AND day(b.d) >= 21) THEN 1 ELSE 0 END AS INTEGER)
         AS fiscal_year,
       CASE WHEN (month(b.d) = 9 AND day(b.d) >= 21) OR month(b.d) IN (10, 11)
                 OR (month(b.d) = 12 AND day(b.d) < 21) THEN 1
            WHEN (month(b.d) = 12 AND day(b.d) >= 21) OR month(b.d) IN (1, 2)
                 OR (month(b.d) = 3 AND day(b.d) < 21) THEN 2
            WHEN (month(b.d) = 3 AND day(b.d) >= 21) OR month(b.d) IN (4, 5)
                 OR (month(b.d) = 6 AND day(b.d) < 21) THEN 3
            ELSE 4 END AS quarter,
       CASE WHEN reason_code IS NULL THEN 'No reason Specified'
            WHEN reason_code = 'DISTANCIA/DINHEIRO TRANSPORTE' THEN 'Distance/Transportation Cost'
            WHEN reason_code = 'ESTA ACAMADO EM CASA' THEN 'Bedridden at Home'
            WHEN reason_code = 'PROBLEMAS FAMILIARES' THEN 'Family Issues'
            WHEN reason_code = 'INSATISFACCAO COM SERVICO NO HDD' THEN 'Unsatisfied with HF Services'
            WHEN reason_code = 'DESMOTIVACAO' THEN 'No Motivation'
            WHEN reason_code = 'TRATAMENTO TRADICIONAL' THEN 'Taking Traditional Medication'
            WHEN reason_code = 'ESQUECEU A DATA' THEN 'Forgot the Date'
            WHEN reason_code = 'PROBLEMAS DE ALIMENTACAO' THEN 'Lack of Food'
            WHEN reason_code = 'EFEITOS SECUNDARIOS ARV' THEN 'Side Effects of ARVs'
            WHEN reason_code = 'TRABALHO' THEN 'Work'
            WHEN reason_code = 'OUTRO' THEN 'Other'
            WHEN reason_code = 'VIAJOU' THEN 'Travel' END AS reason,
       codreferencia AS note
FROM b JOIN {{_patient_rows}} p USING (nid, accessfilepath)
