-- Patient rows whose trimmed nid occurs in two or more rows.
WITH p AS (SELECT rtrim(nid, ' ') AS nid, accessfilepath, hdd, sexo, CAST(datanasc AS DATE) AS datanasc,
                  CAST(datainiciotarv AS DATE) AS datainiciotarv FROM t_paciente),
n AS (SELECT nid, CAST(count(*) AS BIGINT) AS occurrences,
             CAST(count(DISTINCT accessfilepath) AS BIGINT) AS sources FROM p GROUP BY nid)
SELECT p.nid, accessfilepath, hdd, sexo, datanasc, datainiciotarv, occurrences, sources
FROM p JOIN n USING (nid) WHERE occurrences >= 2
