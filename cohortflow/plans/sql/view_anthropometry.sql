-- Weight, height and recorded BMI observations with patient context.
SELECT o.nid, o.accessfilepath, hdd, sex, birth_date, art_start, measure, obs_date, value
FROM {{_observations}} o LEFT JOIN {{_context}} c USING (nid, accessfilepath)
WHERE measure IS NOT NULL
