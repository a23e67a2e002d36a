-- Signed days from 2019-12-21 to the later visit and the later scheduled date.
SELECT nid, accessfilepath,
       CASE WHEN c IS NOT NULL THEN date_diff('day', ev, CASE WHEN p IS NULL OR c >= p THEN c ELSE p END) END
         AS visit_offset,
       CASE WHEN c IS NOT NULL THEN date_diff('day', ev,
         CASE WHEN np IS NULL THEN nc WHEN nc IS NULL THEN np WHEN nc >= np THEN nc ELSE np END) END
         AS appointment_offset
FROM {{_inputs_20191221}}
