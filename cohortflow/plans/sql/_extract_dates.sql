-- Extract rows with the five text dates parsed (day, month as number or English name, year).
SELECT *,
       CASE WHEN datainiciotarv IS NOT NULL AND regexp_matches(split_part(datainiciotarv, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$') THEN CAST(try_strptime(printf('%04d-%02d-%02d', CASE WHEN length(regexp_extract(split_part(datainiciotarv, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 3)) = 4 THEN CAST(regexp_extract(split_part(datainiciotarv, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 3) AS INTEGER) WHEN regexp_matches(regexp_extract(split_part(datainiciotarv, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 3), '^1[3-9]$') THEN 2000 + CAST(regexp_extract(split_part(datainiciotarv, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 3) AS INTEGER) END, CASE WHEN regexp_matches(regexp_extract(split_part(datainiciotarv, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 2), '^[0-9]+$') THEN CAST(regexp_extract(split_part(datainiciotarv, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 2) AS INTEGER) ELSE CASE upper(regexp_extract(split_part(datainiciotarv, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 2)) WHEN 'JAN' THEN 1 WHEN 'FEB' THEN 2 WHEN 'MAR' THEN 3 WHEN 'APR' THEN 4 WHEN 'MAY' THEN 5 WHEN 'JUN' THEN 6 WHEN 'JUL' THEN 7 WHEN 'AUG' THEN 8 WHEN 'SEP' THEN 9 WHEN 'OCT' THEN 10 WHEN 'NOV' THEN 11 WHEN 'DEC' THEN 12 END END, CAST(regexp_extract(split_part(datainiciotarv, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 1) AS INTEGER)), '%Y-%m-%d') AS DATE) END AS art_start,
       CASE WHEN maxofdataseguimento IS NOT NULL AND regexp_matches(split_part(maxofdataseguimento, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$') THEN CAST(try_strptime(printf('%04d-%02d-%02d', CASE WHEN length(regexp_extract(split_part(maxofdataseguimento, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 3)) = 4 THEN CAST(regexp_extract(split_part(maxofdataseguimento, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 3) AS INTEGER) WHEN regexp_matches(regexp_extract(split_part(maxofdataseguimento, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 3), '^1[3-9]$') THEN 2000 + CAST(regexp_extract(split_part(maxofdataseguimento, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 3) AS INTEGER) END, CASE WHEN regexp_matches(regexp_extract(split_part(maxofdataseguimento, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 2), '^[0-9]+$') THEN CAST(regexp_extract(split_part(maxofdataseguimento, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 2) AS INTEGER) ELSE CASE upper(regexp_extract(split_part(maxofdataseguimento, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 2)) WHEN 'JAN' THEN 1 WHEN 'FEB' THEN 2 WHEN 'MAR' THEN 3 WHEN 'APR' THEN 4 WHEN 'MAY' THEN 5 WHEN 'JUN' THEN 6 WHEN 'JUL' THEN 7 WHEN 'AUG' THEN 8 WHEN 'SEP' THEN 9 WHEN 'OCT' THEN 10 WHEN 'NOV' THEN 11 WHEN 'DEC' THEN 12 END END, CAST(regexp_extract(split_part(maxofdataseguimento, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 1) AS INTEGER)), '%Y-%m-%d') AS DATE) END AS consult_date,
       CASE WHEN maxofdataproximaconsulta IS NOT NULL AND regexp_matches(split_part(maxofdataproximaconsulta, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$') THEN CAST(try_strptime(printf('%04d-%02d-%02d', CASE WHEN length(regexp_extract(split_part(maxofdataproximaconsulta, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 3)) = 4 THEN CAST(regexp_extract(split_part(maxofdataproximaconsulta, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 3) AS INTEGER) WHEN regexp_matches(regexp_extract(split_part(maxofdataproximaconsulta, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 3), '^1[3-9]$') THEN 2000 + CAST(regexp_extract(split_part(maxofdataproximaconsulta, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 3) AS INTEGER) END, CASE WHEN regexp_matches(regexp_extract(split_part(maxofdataproximaconsulta, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 2), '^[0-9]+$') THEN CAST(regexp_extract(split_part(maxofdataproximaconsulta, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 2) AS INTEGER) ELSE CASE upper(regexp_extract(split_part(maxofdataproximaconsulta, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 2)) WHEN 'JAN' THEN 1 WHEN 'FEB' THEN 2 WHEN 'MAR' THEN 3 WHEN 'APR' THEN 4 WHEN 'MAY' THEN 5 WHEN 'JUN' THEN 6 WHEN 'JUL' THEN 7 WHEN 'AUG' THEN 8 WHEN 'SEP' THEN 9 WHEN 'OCT' THEN 10 WHEN 'NOV' THEN 11 WHEN 'DEC' THEN 12 END END, CAST(regexp_extract(split_part(maxofdataproximaconsulta, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 1) AS INTEGER)), '%Y-%m-%d') AS DATE) END AS next_consult,
       CASE WHEN maxofdatatarv IS NOT NULL AND regexp_matches(split_part(maxofdatatarv, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$') THEN CAST(try_strptime(printf('%04d-%02d-%02d', CASE WHEN length(regexp_extract(split_part(maxofdatatarv, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 3)) = 4 THEN CAST(regexp_extract(split_part(maxofdatatarv, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 3) AS INTEGER) WHEN regexp_matches(regexp_extract(split_part(maxofdatatarv, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 3), '^1[3-9]$') THEN 2000 + CAST(regexp_extract(split_part(maxofdatatarv, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 3) AS INTEGER) END, CASE WHEN regexp_matches(regexp_extract(split_part(maxofdatatarv, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 2), '^[0-9]+$') THEN CAST(regexp_extract(split_part(maxofdatatarv, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 2) AS INTEGER) ELSE CASE upper(regexp_extract(split_part(maxofdatatarv, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 2)) WHEN 'JAN' THEN 1 WHEN 'FEB' THEN 2 WHEN 'MAR' THEN 3 WHEN 'APR' THEN 4 WHEN 'MAY' THEN 5 WHEN 'JUN' THEN 6 WHEN 'JUL' THEN 7 WHEN 'AUG' THEN 8 WHEN 'SEP' THEN 9 WHEN 'OCT' THEN 10 WHEN 'NOV' THEN 11 WHEN 'DEC' THEN 12 END END, CAST(regexp_extract(split_part(maxofdatatarv, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 1) AS INTEGER)), '%Y-%m-%d') AS DATE) END AS pickup_date,
       CASE WHEN maxofdataproxima IS NOT NULL AND regexp_matches(split_part(maxofdataproxima, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$') THEN CAST(try_strptime(printf('%04d-%02d-%02d', CASE WHEN length(regexp_extract(split_part(maxofdataproxima, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 3)) = 4 THEN CAST(regexp_extract(split_part(maxofdataproxima, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 3) AS INTEGER) WHEN regexp_matches(regexp_extract(split_part(maxofdataproxima, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 3), '^1[3-9]$') THEN 2000 + CAST(regexp_extract(split_part(maxofdataproxima, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 3) AS INTEGER) END, CASE WHEN regexp_matches(regexp_extract(split_part(maxofdataproxima, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 2), '^[0-9]+$') THEN CAST(regexp_extract(split_part(maxofdataproxima, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 2) AS INTEGER) ELSE CASE upper(regexp_extract(split_part(maxofdataproxima, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 2)) WHEN 'JAN' THEN 1 WHEN 'FEB' THEN 2 WHEN 'MAR' THEN 3 WHEN 'APR' THEN 4 WHEN 'MAY' THEN 5 WHEN 'JUN' THEN 6 WHEN 'JUL' THEN 7 WHEN 'AUG' THEN 8 WHEN 'SEP' THEN 9 WHEN 'OCT' THEN 10 WHEN 'NOV' THEN 11 WHEN 'DEC' THEN 12 END END, CAST(regexp_extract(split_part(maxofdataproxima, ' ', 1), '^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$', 1) AS INTEGER)), '%Y-%m-%d') AS DATE) END AS next_pickup
FROM mdd_enrolment_extract
