SELECT 'items' AS source, trim(accepted_raw, (SELECT chars FROM ws)) AS date_text, count(*) AS rows
FROM item_typed WHERE accepted_on IS NULL GROUP BY 1, 2
UNION ALL
SELECT 'packages', trim(accepted_raw, (SELECT chars FROM ws)), count(*)
FROM package_typed WHERE accepted_on IS NULL GROUP BY 1, 2
