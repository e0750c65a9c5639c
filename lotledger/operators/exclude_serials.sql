-- Devices whose serial marks neither a sewer deduct meter nor a hydrant meter.
SELECT ub_device_id, ub_device_type_id, serial_no, active
FROM ub_device
WHERE strpos(upper(coalesce(serial_no, '')), '-S') = 0 AND strpos(upper(coalesce(serial_no, '')), 'HYDRANT') = 0
