-- Per source table: rows, rows with a null key, rows whose key repeats, and copies beyond the first of repeated rows.
SELECT 'lot' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE lot_no IS NULL) AS null_key_rows,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM lot WHERE lot_no IS NOT NULL GROUP BY lot_no HAVING count(*) > 1)) AS duplicate_key_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lot)) AS repeated_rows
FROM lot
UNION ALL
SELECT 'ub_master' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE ub_master_id IS NULL) AS null_key_rows,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM ub_master WHERE ub_master_id IS NOT NULL GROUP BY ub_master_id HAVING count(*) > 1)) AS duplicate_key_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ub_master)) AS repeated_rows
FROM ub_master
UNION ALL
SELECT 'ub_meter_hist' AS table_name, count(*) AS rows, 0 AS null_key_rows, 0 AS duplicate_key_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ub_meter_hist)) AS repeated_rows
FROM ub_meter_hist
UNION ALL
SELECT 'ub_meter_con' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE ub_meter_con_id IS NULL) AS null_key_rows,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM ub_meter_con WHERE ub_meter_con_id IS NOT NULL GROUP BY ub_meter_con_id HAVING count(*) > 1)) AS duplicate_key_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ub_meter_con)) AS repeated_rows
FROM ub_meter_con
UNION ALL
SELECT 'ub_device' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE ub_device_id IS NULL) AS null_key_rows,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM ub_device WHERE ub_device_id IS NOT NULL GROUP BY ub_device_id HAVING count(*) > 1)) AS duplicate_key_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ub_device)) AS repeated_rows
FROM ub_device
UNION ALL
SELECT 'ub_device_type' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE ub_device_type_id IS NULL) AS null_key_rows,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM ub_device_type WHERE ub_device_type_id IS NOT NULL GROUP BY ub_device_type_id HAVING count(*) > 1)) AS duplicate_key_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ub_device_type)) AS repeated_rows
FROM ub_device_type
