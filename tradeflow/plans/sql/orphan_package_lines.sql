SELECT declaration_id, accepted_on, package_count FROM packages
WHERE declaration_id NOT IN (SELECT declaration_id FROM facts)
