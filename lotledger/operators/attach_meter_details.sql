-- Every meter connection with serial and model details where known.
SELECT c.ub_meter_con_id, c.lot_no, c.ub_device_id, d.serial_no,
       t.manufacturer, t.model_no, t.device_size, t.meter_type
FROM ub_meter_con c
LEFT JOIN ub_device d ON d.ub_device_id = c.ub_device_id
LEFT JOIN ub_device_type t ON t.ub_device_type_id = d.ub_device_type_id
