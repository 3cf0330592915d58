SELECT declaration_raw, accepted_raw, count_raw, count(*) AS copies FROM package_raw GROUP BY ALL HAVING count(*) > 1
