-- Item weight over package count across all pairs of items and package lines of a declaration, per day of the items.
-- Both tables hold totals in buckets by declaration, so the pairs are never made and the join moves no rows.
SELECT accepted_on, CASE WHEN packages <> 0 THEN weight / CAST(packages AS DOUBLE) END AS average_weight_per_bulto
FROM (
  SELECT accepted_on, sum(gross_weight * p) AS weight, sum(n * CAST(items AS DECIMAL(19, 0))) AS packages
  FROM item_totals
  JOIN (
    SELECT declaration_id, CAST(sum(package_count) AS DECIMAL(38, 0)) AS n, sum(package_lines) AS p
    FROM package_totals GROUP BY declaration_id
  ) USING (declaration_id)
  GROUP BY accepted_on
)
