-- Latest pickup strictly before 2020-02-10 per record of t_paciente, with its regimen.
SELECT l.* FROM (
  SELECT nid, accessfilepath, d AS last_pickup, nd AS last_next_pickup, reg AS last_regimen FROM (
    SELECT rtrim(nid, ' ') AS nid, accessfilepath, CAST(datatarv AS DATE) AS d, CAST(dataproxima AS DATE) AS nd,
           codregime AS reg,
           row_number() OVER (PARTITION BY rtrim(nid, ' '), accessfilepath ORDER BY CAST(datatarv AS DATE) DESC,
                              CAST(dataproxima AS DATE) DESC NULLS LAST, codregime DESC NULLS LAST) AS rn
    FROM t_tarv WHERE CAST(datatarv AS DATE) < DATE '2020-02-10') WHERE rn = 1) l
SEMI JOIN {{_patient_rows}} p USING (nid, accessfilepath)
