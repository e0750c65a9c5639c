-- Per model of the removed meter: accounts read on both meters of an exchange, and their median use on each.
WITH readings AS (
    SELECT row_number() OVER () AS n, * FROM (SELECT DISTINCT * FROM ub_meter_hist)
), eligible AS (
    SELECT c.lot_no, c.ub_device_id, c.install_date, c.remove_date
    FROM (SELECT DISTINCT * FROM ub_meter_con) c JOIN ub_device d ON d.ub_device_id = c.ub_device_id
    WHERE c.ub_meter_con_id IS NOT NULL AND c.lot_no IS NOT NULL
      AND strpos(upper(coalesce(d.serial_no, '')), '-S') = 0
      AND strpos(upper(coalesce(d.serial_no, '')), 'HYDRANT') = 0
), measured AS (
    SELECT r.n, min(e.ub_device_id) AS device
    FROM readings r
    JOIN ub_master m ON m.cust_no = r.cust_no AND m.cust_sequence = r.cust_sequence
    JOIN eligible e ON e.lot_no = m.lot_no AND e.install_date < r.read_date AND (e.remove_date IS NULL OR e.remove_date >= r.read_date)
    GROUP BY r.n HAVING count(DISTINCT e.ub_device_id) = 1
), exchanges AS (
    SELECT o.lot_no, o.remove_date AS day, o.ub_device_id AS old, i.ub_device_id AS new
    FROM eligible o JOIN eligible i ON i.lot_no = o.lot_no AND i.install_date = o.remove_date AND i.ub_device_id <> o.ub_device_id
    WHERE (SELECT count(*) FROM eligible e WHERE e.lot_no = o.lot_no AND e.remove_date = o.remove_date) = 1
      AND (SELECT count(*) FROM eligible e WHERE e.lot_no = o.lot_no AND e.install_date = o.remove_date) = 1
), compared AS (
    SELECT x.lot_no, x.day, x.old, a.cust_no, a.cust_sequence,
           median(r.consumption) FILTER (d.device = x.old AND r.read_date > x.day - 365 AND r.read_date <= x.day) AS before,
           median(r.consumption) FILTER (d.device = x.new AND r.read_date > x.day AND r.read_date <= x.day + 365) AS after
    FROM exchanges x
    JOIN (SELECT DISTINCT lot_no, cust_no, cust_sequence FROM ub_master) a ON a.lot_no = x.lot_no
    JOIN readings r ON r.cust_no = a.cust_no AND r.cust_sequence = a.cust_sequence
    JOIN measured d ON d.n = r.n
    GROUP BY ALL
)
SELECT t.ub_device_type_id, t.model_no, count(*) AS comparisons, median(c.before) AS use_before, median(c.after) AS use_after
FROM compared c JOIN ub_device d ON d.ub_device_id = c.old LEFT JOIN ub_device_type t ON t.ub_device_type_id = d.ub_device_type_id
WHERE c.before IS NOT NULL AND c.after IS NOT NULL
GROUP BY t.ub_device_type_id, t.model_no
