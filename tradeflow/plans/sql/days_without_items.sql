SELECT CAST(d AS DATE) AS day
FROM generate_series(TIMESTAMP '2024-11-01', TIMESTAMP '2025-04-30', INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT accepted_on FROM facts)
