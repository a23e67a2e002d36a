-- Support groups of the province created since 2015-10-01, per matching facility row.
SELECT DISTINCT g.numgaac, g.hdd, trim(h.designacao) AS facility, trim(h.distrito) AS district,
       CAST(g.datainicio AS DATE) AS created, CAST(g.datadesintegracao AS DATE) AS dissolved,
       g.afinidade AS affinity
FROM t_gaac g JOIN t_hdd h ON h.hdd = g.hdd AND h.accessfilepath = g.accessfilepath
WHERE CAST(g.datainicio AS DATE) >= DATE '2015-10-01' AND upper(trim(strip_accents(h.provincia))) = 'MONTEZIA'
