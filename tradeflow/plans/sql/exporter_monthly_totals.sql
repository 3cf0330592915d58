SELECT exporter_id, CAST(year(accepted_on) AS INTEGER) AS year, CAST(month(accepted_on) AS INTEGER) AS month,
       count(*) AS items, count(DISTINCT declaration_id) AS declarations,
       CAST(sum(CAST(unit_fob AS DECIMAL(38, 6))) AS DOUBLE) AS total_fob
FROM facts GROUP BY 1, 2, 3
