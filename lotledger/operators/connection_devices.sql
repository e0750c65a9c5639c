-- Meter connections to known devices, with serial, model and active flag.
SELECT c.ub_meter_con_id, c.lot_no, c.ub_device_id, c.install_date, c.remove_date, c.con_status,
       d.serial_no, d.ub_device_type_id, d.active
FROM ub_meter_con c JOIN ub_device d ON d.ub_device_id = c.ub_device_id
