-- Shared definitions for the plain-SQL answers of the questions (DuckDB), over
-- the input tables registered as views under their names. Lines are decoded
-- byte by byte as Latin-1, split at ';' outside '"' quotes, and curated with
-- the same rules as the Spark jobs, stated directly in SQL.
item_hex AS (
    SELECT line_id, file_name, line_no, hex(line) AS hx, octet_length(line) AS n FROM export_item_lines
),
item_text AS (
    SELECT line_id, file_name, line_no,
           CASE WHEN n = 0 THEN '' ELSE array_to_string(list_transform(string_split(rtrim(regexp_replace(hx, '(..)', '\1 ', 'g')), ' '), lambda h: chr(('0x' || h)::INTEGER)), '') END AS text
    FROM item_hex
),
item_split AS (
    SELECT line_id, file_name, line_no, text,
           trim(text, ' ' || chr(9)) = '' AS blank,
           regexp_extract_all(';' || text, ';("(?:[^"]|"")*(?:"[^;]*)?|[^;]*)', 1) AS f
    FROM item_text
),
item_status AS (
    SELECT s.file_name,
           CASE WHEN count(l.line_id) = 0 THEN 'missing'
                WHEN len(arg_min(l.f, l.line_no)) < 67 THEN 'narrow'
                ELSE 'read' END AS status,
           count(l.line_id) AS nonblank
    FROM source_files s LEFT JOIN item_split l ON l.file_name = s.file_name AND NOT l.blank
    WHERE s.source = 'items'
    GROUP BY s.file_name
),
item_fields AS (
    SELECT l.line_id, l.file_name,
           list_transform(
               list_transform([1, 2, 25, 29, 65, 66, 67], lambda p:
                   CASE WHEN starts_with(l.f[p], '"')
                        THEN replace(regexp_replace(l.f[p], '^"((?:[^"]|"")*)"?', '\1'), '""', '"')
                        ELSE l.f[p] END),
               lambda u: CASE WHEN u = '' OR u IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                   '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
                   THEN NULL ELSE u END) AS r
    FROM item_split l JOIN item_status s ON s.file_name = l.file_name
    WHERE s.status = 'read' AND NOT l.blank
),
item_raw AS (
    SELECT line_id, file_name, r[1] AS accepted_raw, r[2] AS declaration_raw, r[3] AS total_weight_raw,
           r[4] AS exporter_raw, r[5] AS tariff_raw, r[6] AS item_weight_raw, r[7] AS unit_fob_raw
    FROM item_fields
),
ws AS (
    SELECT ' ' || chr(9) || chr(13) || chr(10) || chr(11) || chr(12) || chr(28) || chr(29) || chr(30) || chr(31)
           || chr(133) || chr(160) AS chars
),
item_trimmed AS (
    SELECT d.*,
           trim(accepted_raw, ws.chars) AS a_t, trim(declaration_raw, ws.chars) AS d_t,
           replace(trim(total_weight_raw, ws.chars), ',', '.') AS tw_n, replace(trim(exporter_raw, ws.chars), ',', '.') AS ex_n,
           replace(trim(tariff_raw, ws.chars), ',', '.') AS ta_n, replace(trim(item_weight_raw, ws.chars), ',', '.') AS iw_n,
           replace(trim(unit_fob_raw, ws.chars), ',', '.') AS fob_n
    FROM (SELECT DISTINCT accepted_raw, declaration_raw, total_weight_raw, exporter_raw, tariff_raw, item_weight_raw,
                 unit_fob_raw FROM item_raw) d, ws
),
item_numbers AS (
    SELECT *,
           CASE WHEN regexp_full_match(lpad(a_t, CAST(greatest(length(a_t), 8) AS INTEGER), '0'), '[0-9]{8}')
                THEN try_strptime(lpad(a_t, CAST(greatest(length(a_t), 8) AS INTEGER), '0'), '%d%m%Y')::DATE END AS day0,
           CASE WHEN regexp_full_match(d_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trunc(TRY_CAST(d_t AS DECIMAL(38, 18))) AS BIGINT) END AS declaration_id,
           CASE WHEN regexp_full_match(tw_n, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tw_n AS DOUBLE) END AS tw_v,
           CASE WHEN regexp_full_match(ex_n, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(ex_n AS DOUBLE) END AS ex_v,
           CASE WHEN regexp_full_match(ta_n, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(ta_n AS DOUBLE) END AS ta_v,
           CASE WHEN regexp_full_match(iw_n, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(iw_n AS DOUBLE) END AS iw_v,
           CASE WHEN regexp_full_match(fob_n, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(fob_n AS DOUBLE) END AS fob_v
    FROM item_trimmed
),
item_typed AS (
    SELECT accepted_raw, declaration_raw, total_weight_raw, exporter_raw, tariff_raw, item_weight_raw, unit_fob_raw,
           CASE WHEN day0 BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' THEN day0 END AS accepted_on,
           declaration_id,
           CASE WHEN isfinite(tw_v) THEN tw_v ELSE 0.0 END AS total_weight,
           COALESCE(CASE WHEN isfinite(ex_v) THEN TRY_CAST(round_even(ex_v, 0) AS BIGINT) END, 0) AS exporter_id,
           COALESCE(CASE WHEN isfinite(ta_v) THEN TRY_CAST(round_even(ta_v, 0) AS BIGINT) END, 0) AS tariff_code,
           CASE WHEN isfinite(iw_v) THEN iw_v ELSE 0.0 END AS item_weight,
           CASE WHEN isfinite(fob_v) THEN fob_v ELSE 0.0 END AS unit_fob
    FROM item_numbers
),
items AS (
    SELECT accepted_on, declaration_id, total_weight, exporter_id, tariff_code, item_weight, unit_fob
    FROM item_typed WHERE accepted_on IS NOT NULL AND declaration_id IS NOT NULL
),
item_rejects AS (
    SELECT accepted_raw, declaration_raw, total_weight_raw, exporter_raw, tariff_raw, item_weight_raw, unit_fob_raw
    FROM item_typed WHERE accepted_on IS NULL OR declaration_id IS NULL
),
facts AS (
    SELECT accepted_on, declaration_id, exporter_id, tariff_code, unit_fob, item_weight FROM items
),
package_hex AS (
    SELECT line_id, file_name, line_no, hex(line) AS hx, octet_length(line) AS n FROM package_lines
),
package_text AS (
    SELECT line_id, file_name, line_no,
           CASE WHEN n = 0 THEN '' ELSE array_to_string(list_transform(string_split(rtrim(regexp_replace(hx, '(..)', '\1 ', 'g')), ' '), lambda h: chr(('0x' || h)::INTEGER)), '') END AS text
    FROM package_hex
),
package_split AS (
    SELECT line_id, file_name, line_no, text,
           trim(text, ' ' || chr(9)) = '' AS blank,
           regexp_extract_all(';' || text, ';("(?:[^"]|"")*(?:"[^;]*)?|[^;]*)', 1) AS f
    FROM package_text
),
package_status AS (
    SELECT s.file_name,
           CASE WHEN count(l.line_id) = 0 THEN 'missing'
                WHEN len(arg_min(l.f, l.line_no)) < 5 THEN 'narrow'
                ELSE 'read' END AS status,
           count(l.line_id) AS nonblank
    FROM source_files s LEFT JOIN package_split l ON l.file_name = s.file_name AND NOT l.blank
    WHERE s.source = 'packages'
    GROUP BY s.file_name
),
package_fields AS (
    SELECT l.line_id, l.file_name,
           list_transform(
               list_transform([1, 2, 5], lambda p:
                   CASE WHEN starts_with(l.f[p], '"')
                        THEN replace(regexp_replace(l.f[p], '^"((?:[^"]|"")*)"?', '\1'), '""', '"')
                        ELSE l.f[p] END),
               lambda u: CASE WHEN u = '' OR u IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                   '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
                   THEN NULL ELSE u END) AS r
    FROM package_split l JOIN package_status s ON s.file_name = l.file_name
    WHERE s.status = 'read' AND NOT l.blank
),
package_raw AS (
    SELECT line_id, file_name, r[1] AS declaration_raw, r[2] AS accepted_raw, r[3] AS count_raw FROM package_fields
),
package_numbers AS (
    SELECT d.*, trim(accepted_raw, ws.chars) AS a_t, trim(declaration_raw, ws.chars) AS d_t,
           trim(count_raw, ws.chars) AS c_t
    FROM (SELECT DISTINCT declaration_raw, accepted_raw, count_raw FROM package_raw) d, ws
),
package_typed AS (
    SELECT declaration_raw, accepted_raw, count_raw,
           CASE WHEN regexp_full_match(lpad(a_t, CAST(greatest(length(a_t), 8) AS INTEGER), '0'), '[0-9]{8}')
                 AND try_strptime(lpad(a_t, CAST(greatest(length(a_t), 8) AS INTEGER), '0'), '%d%m%Y')::DATE
                     BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
                THEN try_strptime(lpad(a_t, CAST(greatest(length(a_t), 8) AS INTEGER), '0'), '%d%m%Y')::DATE END AS accepted_on,
           CASE WHEN regexp_full_match(d_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trunc(TRY_CAST(d_t AS DECIMAL(38, 18))) AS BIGINT) END AS declaration_id,
           COALESCE(CASE WHEN regexp_full_match(c_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                          AND isfinite(TRY_CAST(c_t AS DOUBLE))
                         THEN TRY_CAST(round_even(TRY_CAST(c_t AS DOUBLE), 0) AS BIGINT) END, 0) AS package_count
    FROM package_numbers
),
packages AS (
    SELECT declaration_id, accepted_on, package_count FROM package_typed
    WHERE accepted_on IS NOT NULL AND declaration_id IS NOT NULL
),
package_rejects AS (
    SELECT declaration_raw, accepted_raw, count_raw FROM package_typed
    WHERE accepted_on IS NULL OR declaration_id IS NULL
)
