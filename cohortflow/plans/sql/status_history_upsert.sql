-- History after runs on 2019-09-21 and 2019-12-21 (twice): one row per record and date.
SELECT nid, accessfilepath, DATE '2019-09-21' AS eval_date, status, outcome FROM {{_inputs_20190921_status}}
UNION ALL
SELECT nid, accessfilepath, DATE '2019-12-21', status, outcome FROM {{tx_curr_status}}
