-- Earlier of the recorded ART start and the first pickup up to 2019-12-21, per patient record.
WITH pat AS (
  SELECT * FROM (
    SELECT rtrim(nid, ' ') AS nid, accessfilepath, CAST(datainiciotarv AS DATE) AS recorded,
           row_number() OVER (PARTITION BY rtrim(nid, ' '), accessfilepath ORDER BY
             hdd DESC NULLS LAST, sexo DESC NULLS LAST, CAST(datanasc AS DATE) DESC NULLS LAST,
             idade DESC NULLS LAST, meses DESC NULLS LAST, current_age DESC NULLS LAST,
             codproveniencia DESC NULLS LAST, CAST(dataabertura AS DATE) DESC NULLS LAST,
             CAST(datadiagnostico AS DATE) DESC NULLS LAST, CAST(datainiciotarv AS DATE) DESC NULLS LAST,
             CAST(datasaidatarv AS DATE) DESC NULLS LAST, codestado DESC NULLS LAST) AS rn
    FROM t_paciente) WHERE rn = 1),
fp AS (
  SELECT rtrim(nid, ' ') AS nid, accessfilepath, min(CAST(datatarv AS DATE)) AS first_pickup
  FROM t_tarv WHERE CAST(datatarv AS DATE) <= DATE '2019-12-21' GROUP BY 1, 2)
SELECT nid, accessfilepath, recorded, first_pickup,
       CASE WHEN recorded IS NULL THEN first_pickup WHEN first_pickup IS NULL THEN recorded
            WHEN first_pickup < recorded THEN first_pickup ELSE recorded END AS revised
FROM pat LEFT JOIN fp USING (nid, accessfilepath)
