-- Referred from antenatal care and aged 14 or more at entry.
SELECT nid, accessfilepath,
       CASE WHEN upper(trim(codproveniencia)) = 'PTV' AND idade >= 14 THEN 1 END AS pregnant_proxy
FROM {{_patient_rows}}
