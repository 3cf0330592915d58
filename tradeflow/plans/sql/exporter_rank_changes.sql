, weekly AS (
    SELECT strftime(accepted_on, '%Y-%W') AS week, exporter_id,
           CAST(sum(CAST(unit_fob AS DECIMAL(38, 6))) AS DOUBLE) AS total_fob
    FROM facts GROUP BY 1, 2
), ranked AS (
    SELECT week, CAST(rank() OVER (PARTITION BY week ORDER BY total_fob DESC) AS BIGINT) AS rank, exporter_id
    FROM weekly
)
SELECT exporter_id, week, rank,
       lag(week) OVER (PARTITION BY exporter_id ORDER BY week) AS previous_week,
       lag(rank) OVER (PARTITION BY exporter_id ORDER BY week) AS previous_rank
FROM ranked
