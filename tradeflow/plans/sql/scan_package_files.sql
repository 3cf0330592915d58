SELECT line_id, file_name, declaration_raw, accepted_raw, count_raw FROM package_raw
