-- Eligible connections numbered within their lot by tier, then highest id.
SELECT ub_meter_con_id, lot_no, ub_device_id, install_date, meter_tier,
       CAST(row_number() OVER (PARTITION BY lot_no ORDER BY meter_tier, ub_meter_con_id DESC) AS INTEGER) AS rn
FROM (SELECT c.ub_meter_con_id, c.lot_no, c.ub_device_id, c.install_date,
             CASE WHEN upper(rtrim(coalesce(c.con_status, ''), ' ')) = 'ACTIVE' AND c.remove_date IS NULL THEN 1
                  WHEN upper(rtrim(coalesce(c.con_status, ''), ' ')) = 'ACTIVE' THEN 2
                  WHEN c.remove_date IS NULL THEN 3 ELSE 4 END AS meter_tier
      FROM ub_meter_con c JOIN ub_device d ON d.ub_device_id = c.ub_device_id
      WHERE c.ub_meter_con_id IS NOT NULL AND c.lot_no IS NOT NULL
        AND strpos(upper(coalesce(d.serial_no, '')), '-S') = 0
        AND strpos(upper(coalesce(d.serial_no, '')), 'HYDRANT') = 0)
