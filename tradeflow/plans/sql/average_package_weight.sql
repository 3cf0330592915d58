, daily AS (
    SELECT f.accepted_on,
           CASE WHEN sum(p.package_count) <> 0
                THEN CAST(sum(CAST(f.item_weight AS DECIMAL(38, 6))) AS DOUBLE) / CAST(sum(p.package_count) AS DOUBLE)
           END AS ratio
    FROM facts f JOIN packages p ON p.declaration_id = f.declaration_id
    GROUP BY f.accepted_on
)
SELECT avg(ratio) AS average_weight_per_bulto FROM daily
WHERE accepted_on BETWEEN DATE '2025-03-01' AND DATE '2025-04-30'
