SELECT 'items' AS table_name, CAST(year(accepted_on) AS INTEGER) AS year, CAST(month(accepted_on) AS INTEGER) AS month,
       count(*) AS rows
FROM items GROUP BY 2, 3
UNION ALL
SELECT 'packages', CAST(year(accepted_on) AS INTEGER), CAST(month(accepted_on) AS INTEGER), count(*)
FROM packages GROUP BY 2, 3
