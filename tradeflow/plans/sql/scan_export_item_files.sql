SELECT line_id, file_name, accepted_raw, declaration_raw, total_weight_raw, exporter_raw, tariff_raw,
       item_weight_raw, unit_fob_raw
FROM item_raw
