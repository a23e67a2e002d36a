-- Clinical exclusion flags for six-month dispensing on 2019-12-21.
WITH inh AS (SELECT rtrim(nid, ' ') AS nid, accessfilepath,
                    max(CASE WHEN upper(trim(codtratamento)) LIKE 'ISONIAZ%' AND CAST(data AS DATE) >= DATE '2019-06-21'
                             THEN 1 ELSE 0 END) AS isoniazid FROM t_tratamentoseguimento GROUP BY 1, 2),
who AS (SELECT rtrim(nid, ' ') AS nid, accessfilepath,
               max(CASE WHEN upper(trim(estadiooms)) LIKE 'III%' OR upper(trim(estadiooms)) LIKE 'IV%'
                        THEN 1 ELSE 0 END) AS who_3_4 FROM t_seguimento GROUP BY 1, 2),
pb AS (SELECT rtrim(nid, ' ') AS nid, accessfilepath,
              max(CASE WHEN gravida = 1 OR upper(trim(tipoaleitamento)) LIKE 'M%' THEN 1 ELSE 0 END) AS preg_bf
       FROM t_adulto GROUP BY 1, 2),
g AS (SELECT rtrim(nid, ' ') AS nid, accessfilepath,
             max(CASE WHEN datasaida IS NULL OR CAST(datasaida AS DATE) <= DATE '2019-12-21' THEN 1 ELSE 0 END) AS in_group
      FROM t_gaac_actividades GROUP BY 1, 2),
vl AS (SELECT nid, d AS last_vl_date, r AS last_vl FROM (
         SELECT nid, d, r, row_number() OVER (PARTITION BY nid ORDER BY d DESC, r DESC NULLS LAST) AS rn
         FROM {{_labs}} WHERE exam = 'CARGA VIRAL' AND d < DATE '2019-12-21') WHERE rn = 1),
cd AS (SELECT nid, max(CASE WHEN rn = 1 THEN r END) AS cd4_last, max(CASE WHEN rn = 2 THEN r END) AS cd4_second
       FROM (SELECT nid, r, row_number() OVER (PARTITION BY nid ORDER BY d DESC, r DESC NULLS LAST) AS rn
             FROM {{_labs}} WHERE exam = 'CD4' AND param IS NOT NULL AND param <> 'ABSOLUTO'
               AND d < DATE '2019-12-21') GROUP BY nid)
SELECT p.nid, p.accessfilepath, isoniazid, who_3_4, preg_bf, in_group, last_vl, last_vl_date, cd4_last, cd4_second
FROM {{_patient_rows}} p
LEFT JOIN inh USING (nid, accessfilepath) LEFT JOIN who USING (nid, accessfilepath)
LEFT JOIN pb USING (nid, accessfilepath) LEFT JOIN g USING (nid, accessfilepath)
LEFT JOIN vl USING (nid) LEFT JOIN cd USING (nid)
