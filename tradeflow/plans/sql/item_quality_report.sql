, n AS (SELECT count(*) AS total FROM items),
m AS (
    SELECT 'accepted_on' AS column_name, count(accepted_on) AS nn, count(DISTINCT accepted_on) AS d,
           'percentage_in_2025' AS validity_check, count(*) FILTER (WHERE year(accepted_on) = 2025) AS v FROM items
    UNION ALL SELECT 'declaration_id', count(declaration_id), count(DISTINCT declaration_id), NULL, NULL FROM items
    UNION ALL SELECT 'exporter_id', count(exporter_id), count(DISTINCT exporter_id), NULL, NULL FROM items
    UNION ALL SELECT 'total_weight', count(total_weight), count(DISTINCT total_weight), NULL, NULL FROM items
    UNION ALL SELECT 'unit_fob', count(unit_fob), count(DISTINCT unit_fob), 'percentage_positive',
           count(*) FILTER (WHERE unit_fob >= 0) FROM items
    UNION ALL SELECT 'item_weight', count(item_weight), count(DISTINCT item_weight), NULL, NULL FROM items
    UNION ALL SELECT 'tariff_code', count(tariff_code), count(DISTINCT tariff_code), NULL, NULL FROM items
)
SELECT column_name, total AS total_rows,
       printf('%.2f', nn / total * 100) || '%' AS completeness,
       printf('%.2f', d / total * 100) || '%' AS uniqueness,
       validity_check,
       CASE WHEN validity_check IS NOT NULL THEN printf('%.2f', v / total * 100) || '%' END AS validity
FROM m, n WHERE total > 0
