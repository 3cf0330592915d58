, weekly AS (
    SELECT strftime(accepted_on, '%Y-%W') AS week, exporter_id, sum(CAST(unit_fob AS DECIMAL(38, 6))) AS total_dec
    FROM facts GROUP BY 1, 2
), shares AS (
    SELECT week, exporter_id, CAST(total_dec AS DOUBLE) AS total_fob,
           CAST(sum(total_dec) OVER (PARTITION BY week) AS DOUBLE) AS week_total
    FROM weekly
)
SELECT week, exporter_id, total_fob, week_total,
       CASE WHEN week_total <> 0 THEN total_fob / week_total * 100 END AS share
FROM shares
