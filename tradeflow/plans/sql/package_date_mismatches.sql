SELECT p.declaration_id, p.accepted_on AS package_day, count(*) AS package_lines
FROM packages p
WHERE p.declaration_id IN (SELECT declaration_id FROM facts)
  AND NOT EXISTS (SELECT 1 FROM facts f WHERE f.declaration_id = p.declaration_id AND f.accepted_on = p.accepted_on)
GROUP BY 1, 2
