SELECT 'items' AS source, trim(declaration_raw, (SELECT chars FROM ws)) AS id_text, count(*) AS rows
FROM item_typed WHERE declaration_id IS NULL GROUP BY 1, 2
UNION ALL
SELECT 'packages', trim(declaration_raw, (SELECT chars FROM ws)), count(*)
FROM package_typed WHERE declaration_id IS NULL GROUP BY 1, 2
