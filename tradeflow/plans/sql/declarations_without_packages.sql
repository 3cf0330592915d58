SELECT declaration_id, count(*) AS items, min(accepted_on) AS first_day FROM facts
WHERE declaration_id NOT IN (SELECT declaration_id FROM packages)
GROUP BY declaration_id
