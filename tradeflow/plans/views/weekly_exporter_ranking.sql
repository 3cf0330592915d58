-- Exporters ranked within each week by their exact total unit FOB; values beyond 10^32 are added as doubles.
SELECT week, CAST(rank() OVER (PARTITION BY week ORDER BY total_fob DESC) AS BIGINT) AS rank, exporter_id, total_fob
FROM (
  SELECT
    format_string('%04d-%02d', year(accepted_on), CAST(floor((dayofyear(accepted_on) + 6 - weekday(accepted_on)) / 7) AS INT)) AS week,
    exporter_id,
    coalesce(CAST(try_sum(try_cast(unit_fob AS DECIMAL(38, 6))) AS DOUBLE), 0D)
      + coalesce(sum(CASE WHEN try_cast(unit_fob AS DECIMAL(38, 6)) IS NULL THEN unit_fob END), 0D) AS total_fob
  FROM item_facts
  GROUP BY 1, 2
)
