-- The enrolment extract's text dates as dates, one row per extract row.
SELECT caminho, nid, art_start, consult_date, next_consult, pickup_date, next_pickup FROM {{_extract_dates}}
