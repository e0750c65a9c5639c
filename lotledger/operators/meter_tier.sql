-- Per connection: 1 Active and open, 2 Active, 3 open, 4 otherwise.
SELECT ub_meter_con_id, lot_no,
       CASE WHEN upper(rtrim(coalesce(con_status, ''), ' ')) = 'ACTIVE' AND remove_date IS NULL THEN 1
            WHEN upper(rtrim(coalesce(con_status, ''), ' ')) = 'ACTIVE' THEN 2
            WHEN remove_date IS NULL THEN 3 ELSE 4 END AS meter_tier
FROM ub_meter_con
WHERE ub_meter_con_id IS NOT NULL
