-- Devices open on two or more connections.
SELECT ub_device_id, count(*) AS open_connections, count(DISTINCT lot_no) AS lots
FROM ub_meter_con
WHERE remove_date IS NULL
GROUP BY ub_device_id
HAVING count(*) >= 2
