-- Absolute CD4 on each nid's first and second test dates (undated first), gap and distance from start.
WITH per AS (SELECT nid, d, max(r) AS v FROM {{_labs}} WHERE exam = 'CD4' AND param = 'ABSOLUTO' GROUP BY nid, d),
rk AS (SELECT *, row_number() OVER (PARTITION BY nid ORDER BY d ASC NULLS FIRST) AS k FROM per),
st AS (SELECT rtrim(nid, ' ') AS nid, min(CAST(datainiciotarv AS DATE)) AS art_start FROM t_paciente GROUP BY 1)
SELECT a.nid, st.art_start, a.d AS date_1, a.v AS cd4_1, b.d AS date_2, b.v AS cd4_2,
       date_diff('day', a.d, b.d) AS gap_days, date_diff('day', st.art_start, a.d) AS days_from_start_1,
       date_diff('day', st.art_start, b.d) AS days_from_start_2
FROM (SELECT * FROM rk WHERE k = 1) a LEFT JOIN (SELECT * FROM rk WHERE k = 2) b USING (nid)
LEFT JOIN st USING (nid)
