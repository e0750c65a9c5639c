-- Devices naming a meter model that does not exist.
SELECT ub_device_id, ub_device_type_id, serial_no
FROM ub_device d
WHERE ub_device_type_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ub_device_type t WHERE t.ub_device_type_id = d.ub_device_type_id)
