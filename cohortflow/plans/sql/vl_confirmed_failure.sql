-- Earliest pair of consecutive viral-load dates above 1000 within 3 months, after 6 months on ART.
WITH per AS (SELECT nid, d, max(r) AS v FROM {{_labs}} WHERE exam = 'CARGA VIRAL' AND d IS NOT NULL GROUP BY nid, d),
seq AS (SELECT nid, d AS d2, v AS v2, lag(d) OVER w AS d1, lag(v) OVER w AS v1
        FROM per WINDOW w AS (PARTITION BY nid ORDER BY d)),
st AS (SELECT rtrim(nid, ' ') AS nid, min(CAST(datainiciotarv AS DATE)) AS s FROM t_paciente GROUP BY 1),
pairs AS (SELECT seq.* FROM seq JOIN st USING (nid)
          WHERE v1 > 1000 AND v2 > 1000 AND d2 <= CAST(d1 + INTERVAL 3 MONTH AS DATE)
            AND d1 >= CAST(s + INTERVAL 6 MONTH AS DATE))
SELECT nid, d1 AS first_date, d2 AS confirm_date, v1 AS first_result, v2 AS confirm_result
FROM (SELECT *, row_number() OVER (PARTITION BY nid ORDER BY d1) AS rn FROM pairs) WHERE rn = 1
