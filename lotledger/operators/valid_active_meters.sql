-- Open connections with id and lot to an active device that is not a sewer meter.
SELECT c.ub_meter_con_id, c.lot_no, c.ub_device_id, c.install_date, d.serial_no
FROM ub_meter_con c JOIN ub_device d ON d.ub_device_id = c.ub_device_id
WHERE c.ub_meter_con_id IS NOT NULL AND c.lot_no IS NOT NULL AND c.remove_date IS NULL
  AND d.active = 1 AND strpos(upper(coalesce(d.serial_no, '')), '-S') = 0
