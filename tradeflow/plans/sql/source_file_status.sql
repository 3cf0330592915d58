SELECT file_name, 'items' AS source, status, CASE WHEN status = 'read' THEN nonblank ELSE 0 END AS lines_read
FROM item_status
UNION ALL
SELECT file_name, 'packages' AS source, status, CASE WHEN status = 'read' THEN nonblank ELSE 0 END AS lines_read
FROM package_status
