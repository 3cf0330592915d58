SELECT file_name, CAST(CASE WHEN blank THEN 0 ELSE len(f) END AS INTEGER) AS fields, count(*) AS lines
FROM (SELECT file_name, blank, f FROM item_split UNION ALL SELECT file_name, blank, f FROM package_split)
GROUP BY 1, 2
