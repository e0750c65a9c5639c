-- Per lot: the valid active meter connection with the highest connection id.
SELECT lot_no, ub_meter_con_id, ub_device_id, install_date, serial_no
FROM (SELECT c.lot_no, c.ub_meter_con_id, c.ub_device_id, c.install_date, d.serial_no,
             row_number() OVER (PARTITION BY c.lot_no ORDER BY c.ub_meter_con_id DESC) AS rn
      FROM ub_meter_con c JOIN ub_device d ON d.ub_device_id = c.ub_device_id
      WHERE c.ub_meter_con_id IS NOT NULL AND c.lot_no IS NOT NULL AND c.remove_date IS NULL
        AND d.active = 1 AND strpos(upper(coalesce(d.serial_no, '')), '-S') = 0)
WHERE rn = 1
