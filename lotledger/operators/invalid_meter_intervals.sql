-- Connections removed before they were installed.
SELECT ub_meter_con_id, lot_no, ub_device_id, install_date, remove_date
FROM ub_meter_con
WHERE remove_date IS NOT NULL AND remove_date < install_date
