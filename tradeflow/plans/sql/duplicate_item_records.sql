SELECT accepted_raw, declaration_raw, total_weight_raw, exporter_raw, tariff_raw, item_weight_raw, unit_fob_raw,
       count(*) AS copies
FROM item_raw GROUP BY ALL HAVING count(*) > 1
