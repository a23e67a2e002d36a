-- One row per patient record: the greatest row by its columns in declared order.
SELECT * EXCLUDE (rn) FROM (
  SELECT rtrim(nid, ' ') AS nid, accessfilepath, hdd, sexo, CAST(datanasc AS DATE) AS datanasc, idade,
         codproveniencia, CAST(dataabertura AS DATE) AS dataabertura, CAST(datainiciotarv AS DATE) AS s,
         CAST(datasaidatarv AS DATE) AS x, codestado AS code,
         row_number() OVER (PARTITION BY rtrim(nid, ' '), accessfilepath ORDER BY
           hdd DESC NULLS LAST, sexo DESC NULLS LAST, CAST(datanasc AS DATE) DESC NULLS LAST,
           idade DESC NULLS LAST, meses DESC NULLS LAST, current_age DESC NULLS LAST,
           codproveniencia DESC NULLS LAST, CAST(dataabertura AS DATE) DESC NULLS LAST,
           CAST(datadiagnostico AS DATE) DESC NULLS LAST, CAST(datainiciotarv AS DATE) DESC NULLS LAST,
           CAST(datasaidatarv AS DATE) DESC NULLS LAST, codestado DESC NULLS LAST) AS rn
  FROM t_paciente) WHERE rn = 1
