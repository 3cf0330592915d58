, daily AS (
    SELECT accepted_on, CAST(sum(CAST(unit_fob AS DECIMAL(38, 6))) AS DOUBLE) / count(*) AS average_fob
    FROM facts GROUP BY accepted_on
), trend AS (
    SELECT accepted_on, average_fob, lag(average_fob) OVER (ORDER BY accepted_on) AS prev FROM daily
)
SELECT strftime(accepted_on, '%Y-%m-%d') AS period, average_fob,
       CASE WHEN prev > 0 THEN (average_fob - prev) / prev * 100 END AS change_from_previous
FROM trend WHERE accepted_on BETWEEN DATE '2025-03-01' AND DATE '2025-04-30'
