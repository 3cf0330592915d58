SELECT exporter_id, count(*) AS items, count(DISTINCT declaration_id) AS declarations,
       CAST(sum(CAST(unit_fob AS DECIMAL(38, 6))) AS DOUBLE) AS total_fob
FROM facts WHERE accepted_on BETWEEN DATE '2025-03-01' AND DATE '2025-04-30'
GROUP BY exporter_id
