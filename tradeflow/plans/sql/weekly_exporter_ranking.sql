, weekly AS (
    SELECT strftime(accepted_on, '%Y-%W') AS week, exporter_id,
           CAST(sum(CAST(unit_fob AS DECIMAL(38, 6))) AS DOUBLE) AS total_fob
    FROM facts GROUP BY 1, 2
)
SELECT week, CAST(rank() OVER (PARTITION BY week ORDER BY total_fob DESC) AS BIGINT) AS rank, exporter_id, total_fob
FROM weekly
WHERE week BETWEEN strftime(DATE '2025-03-01', '%Y-%W') AND strftime(DATE '2025-04-30', '%Y-%W')
