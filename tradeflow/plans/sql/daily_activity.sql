SELECT accepted_on, count(*) AS items, count(DISTINCT declaration_id) AS declarations,
       count(DISTINCT exporter_id) AS exporters, CAST(sum(CAST(unit_fob AS DECIMAL(38, 6))) AS DOUBLE) AS fob_sum
FROM facts GROUP BY accepted_on
