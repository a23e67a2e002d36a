-- Status inputs on 2019-09-21 with the first pickup and the revised start.
SELECT i.*, f.fp,
       CASE WHEN i.s IS NULL THEN f.fp WHEN f.fp IS NULL THEN i.s WHEN f.fp < i.s THEN f.fp ELSE i.s END AS s2,
       CASE upper(trim(i.code)) WHEN 'ABANDONO' THEN 'Abandon' WHEN 'SUSPENDER TRATAMENTO' THEN 'ART Suspend'
            WHEN 'TRANSFERIDO PARA' THEN 'Transferred Out' WHEN 'OBITOU' THEN 'Dead' WHEN 'OBITO' THEN 'Dead' END AS label
FROM {{_inputs_20190921}} i
LEFT JOIN (SELECT rtrim(nid, ' ') AS nid, accessfilepath, min(CAST(datatarv AS DATE)) AS fp FROM t_tarv
           WHERE CAST(datatarv AS DATE) <= DATE '2019-09-21' GROUP BY 1, 2) f USING (nid, accessfilepath)
