-- Rows of the meter inventory whose lot has no account at all.
SELECT i.lot_no, i.service_address, i.meter_install_date, i.meter_serial_number
FROM {{meter_inventory}} i
WHERE NOT EXISTS (SELECT 1 FROM ub_master m WHERE m.lot_no = i.lot_no)
