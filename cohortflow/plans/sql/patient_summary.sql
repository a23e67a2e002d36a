-- One summary row per patient record; events dated strictly before 2020-02-10.
WITH geo AS (SELECT hdd, accessfilepath, max(trim(provincia)) AS province, max(trim(distrito)) AS district,
                    max(trim(designacao)) AS facility FROM t_hdd GROUP BY 1, 2),
preg AS (SELECT rtrim(nid, ' ') AS nid, accessfilepath, max(gravida) AS pregnant FROM t_adulto GROUP BY 1, 2),
fi AS (SELECT nid, accessfilepath, d AS first_pickup, reg AS first_regimen FROM (
         SELECT rtrim(nid, ' ') AS nid, accessfilepath, CAST(datatarv AS DATE) AS d, codregime AS reg,
                row_number() OVER (PARTITION BY rtrim(nid, ' '), accessfilepath
                                   ORDER BY CAST(datatarv AS DATE), codregime NULLS FIRST) AS rn
         FROM t_tarv WHERE upper(trim(tipotarv)) = 'INICIA' AND CAST(datatarv AS DATE) < DATE '2020-02-10')
       WHERE rn = 1),
lc AS (SELECT nid, accessfilepath, d AS last_consultation, nd AS last_next_consultation FROM (
         SELECT rtrim(nid, ' ') AS nid, accessfilepath, CAST(dataseguimento AS DATE) AS d,
                CAST(dataproximaconsulta AS DATE) AS nd,
                row_number() OVER (PARTITION BY rtrim(nid, ' '), accessfilepath
                                   ORDER BY CAST(dataseguimento AS DATE) DESC,
                                            CAST(dataproximaconsulta AS DATE) DESC NULLS LAST) AS rn
         FROM t_seguimento WHERE CAST(dataseguimento AS DATE) < DATE '2020-02-10') WHERE rn = 1),
labs AS (SELECT * FROM {{_labs}} WHERE d < DATE '2020-02-10'),
pcr AS (SELECT nid, accessfilepath, d AS last_pcr_date, codparametro AS pcr_result FROM (
          SELECT *, row_number() OVER (PARTITION BY nid, accessfilepath
                                       ORDER BY d DESC, codparametro DESC NULLS LAST) AS rn
          FROM labs WHERE exam = 'PCR') WHERE rn = 1),
fv AS (SELECT nid, accessfilepath, d AS first_vl_date, r AS first_vl FROM (
         SELECT *, row_number() OVER (PARTITION BY nid, accessfilepath ORDER BY d, r DESC NULLS LAST) AS rn
         FROM labs WHERE exam = 'CARGA VIRAL') WHERE rn = 1),
lv AS (SELECT nid, accessfilepath, d AS last_vl_date, r AS last_vl FROM (
         SELECT *, row_number() OVER (PARTITION BY nid, accessfilepath ORDER BY d DESC, r DESC NULLS LAST) AS rn
         FROM labs WHERE exam = 'CARGA VIRAL') WHERE rn = 1),
grp AS (SELECT nid, accessfilepath, numgaac AS group_number FROM (
          SELECT rtrim(nid, ' ') AS nid, accessfilepath, numgaac,
                 row_number() OVER (PARTITION BY rtrim(nid, ' '), accessfilepath
                                    ORDER BY CAST(datainscricao AS DATE) DESC, numgaac DESC NULLS LAST) AS rn
          FROM t_gaac_actividades WHERE CAST(datainscricao AS DATE) < DATE '2020-02-10') WHERE rn = 1)
SELECT p.nid, p.accessfilepath, p.hdd, province, district, facility,
       CASE WHEN upper(trim(p.sexo)) IN ('F', 'M') THEN upper(trim(p.sexo)) END AS sex,
       p.datanasc AS birth_date, p.s AS art_start, p.x AS exit_date, p.code AS exit_code, pregnant,
       first_pickup, first_regimen, last_pickup, last_next_pickup, last_regimen, last_consultation,
       last_next_consultation, last_pcr_date, pcr_result, first_vl_date, first_vl, last_vl_date, last_vl,
       group_number, date_diff('day', DATE '2020-02-10', p.s) AS time_on_art_days
FROM {{_patient_rows}} p
LEFT JOIN geo USING (hdd, accessfilepath) LEFT JOIN preg USING (nid, accessfilepath)
LEFT JOIN fi USING (nid, accessfilepath) LEFT JOIN {{_last_pickups}} l USING (nid, accessfilepath)
LEFT JOIN lc USING (nid, accessfilepath) LEFT JOIN pcr USING (nid, accessfilepath)
LEFT JOIN fv USING (nid, accessfilepath) LEFT JOIN lv USING (nid, accessfilepath)
LEFT JOIN grp USING (nid, accessfilepath)
