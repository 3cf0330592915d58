, daily AS (
    SELECT exporter_id, accepted_on, CAST(sum(CAST(unit_fob AS DECIMAL(38, 6))) AS DOUBLE) / count(*) AS average_fob
    FROM facts GROUP BY 1, 2
), trend AS (
    SELECT *, lag(average_fob) OVER (PARTITION BY exporter_id ORDER BY accepted_on) AS prev FROM daily
)
SELECT exporter_id, strftime(accepted_on, '%Y-%m-%d') AS period, average_fob,
       CASE WHEN prev > 0 THEN (average_fob - prev) / prev * 100 END AS change_from_previous
FROM trend
