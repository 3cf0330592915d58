, reasons AS (
    SELECT 'items' AS source,
           CASE WHEN accepted_on IS NULL AND declaration_id IS NULL THEN 'both'
                WHEN accepted_on IS NULL THEN 'bad_date' ELSE 'bad_declaration' END AS reason
    FROM item_typed WHERE accepted_on IS NULL OR declaration_id IS NULL
    UNION ALL
    SELECT 'packages',
           CASE WHEN accepted_on IS NULL AND declaration_id IS NULL THEN 'both'
                WHEN accepted_on IS NULL THEN 'bad_date' ELSE 'bad_declaration' END
    FROM package_typed WHERE accepted_on IS NULL OR declaration_id IS NULL
)
SELECT source, reason, count(*) AS rows FROM reasons GROUP BY 1, 2
