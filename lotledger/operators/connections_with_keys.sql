-- Meter connections carrying both a connection id and a lot.
SELECT ub_meter_con_id, lot_no, ub_device_id, install_date, remove_date, con_status, location, service_point
FROM ub_meter_con
WHERE ub_meter_con_id IS NOT NULL AND lot_no IS NOT NULL
