-- Per nid, rows holding the latest consultation and latest pickup, with 3-month and 6-month flags.
WITH r AS (
  SELECT trim(e.nid) AS nid, e.hdd, trim(e.designacao) AS facility,
         CASE WHEN coalesce(upper(trim(strip_accents(e.provincia))), '') = '' THEN dp.fill
              ELSE upper(trim(strip_accents(e.provincia))) END AS province,
         e.consult_date, e.next_consult, e.pickup_date, e.next_pickup
  FROM (SELECT DISTINCT * FROM {{_extract_dates}}) e
  LEFT JOIN {{_district_province}} dp ON dp.district = upper(trim(strip_accents(e.distrito)))
  WHERE e.nid IS NOT NULL AND trim(e.nid) <> ''),
m AS (SELECT *, max(consult_date) OVER (PARTITION BY nid) AS mc, max(pickup_date) OVER (PARTITION BY nid) AS mp FROM r)
SELECT nid, hdd, facility, province, consult_date, next_consult, pickup_date, next_pickup,
       CASE WHEN round(date_diff('day', pickup_date, next_pickup) / (365.0 / 12)) = 3 THEN 1 ELSE 0 END AS enrol_3m,
       CASE WHEN round(date_diff('day', consult_date, next_consult) / (365.0 / 12)) = 6 THEN 1 ELSE 0 END AS enrol_6m
FROM m WHERE consult_date IS NOT DISTINCT FROM mc AND pickup_date IS NOT DISTINCT FROM mp
