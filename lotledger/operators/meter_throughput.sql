-- Per device: the distinct readings that only it can have measured; the rest in one row without a device.
WITH readings AS (
    SELECT row_number() OVER () AS n, * FROM (SELECT DISTINCT * FROM ub_meter_hist)
), eligible AS (
    SELECT c.lot_no, c.ub_device_id, c.install_date, c.remove_date
    FROM ub_meter_con c JOIN ub_device d ON d.ub_device_id = c.ub_device_id
    WHERE c.ub_meter_con_id IS NOT NULL AND c.lot_no IS NOT NULL
      AND strpos(upper(coalesce(d.serial_no, '')), '-S') = 0
      AND strpos(upper(coalesce(d.serial_no, '')), 'HYDRANT') = 0
), candidates AS (
    SELECT r.n, min(e.ub_device_id) AS ub_device_id
    FROM readings r
    JOIN ub_master m ON m.cust_no = r.cust_no AND m.cust_sequence = r.cust_sequence
    JOIN eligible e ON e.lot_no = m.lot_no AND e.install_date < r.read_date AND (e.remove_date IS NULL OR e.remove_date >= r.read_date)
    GROUP BY r.n HAVING count(DISTINCT e.ub_device_id) = 1
), measured AS (
    SELECT c.ub_device_id, count(*) AS readings, sum(r.consumption) AS consumption, max(r.read_date) AS last_read_date
    FROM readings r LEFT JOIN candidates c ON c.n = r.n GROUP BY c.ub_device_id
)
SELECT m.ub_device_id, t.model_no, t.device_size, m.readings, m.consumption, m.last_read_date
FROM measured m LEFT JOIN ub_device d ON d.ub_device_id = m.ub_device_id
LEFT JOIN ub_device_type t ON t.ub_device_type_id = d.ub_device_type_id
