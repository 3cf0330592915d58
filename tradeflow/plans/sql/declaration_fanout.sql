, i AS (SELECT declaration_id, count(*) AS items FROM facts GROUP BY 1),
p AS (SELECT declaration_id, count(*) AS package_lines FROM packages GROUP BY 1)
SELECT declaration_id, items, package_lines, items * package_lines AS pairs FROM i JOIN p USING (declaration_id)
