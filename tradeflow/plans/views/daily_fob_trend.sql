-- Daily mean unit FOB with the percent change from the previous day that has data.
SELECT
  date_format(accepted_on, 'yyyy-MM-dd') AS period,
  average_fob,
  CASE WHEN previous > 0 THEN (average_fob - previous) / previous * 100 END AS change_from_previous
FROM (
  SELECT accepted_on, average_fob, lag(average_fob) OVER (ORDER BY accepted_on) AS previous
  FROM (SELECT accepted_on, nanvl(avg(unit_fob), NULL) AS average_fob FROM item_facts GROUP BY accepted_on)
)
