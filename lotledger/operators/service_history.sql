-- Per lot and run of days with the same account and meter: every change day is
-- looked up among all intervals of the lot, then equal neighbours are joined.
WITH accounts AS (
    SELECT lot_no, ub_master_id, connect_date AS s, coalesce(final_date, DATE '9999-12-31') AS e,
           lpad(CASE WHEN length(CAST(cust_no AS VARCHAR)) > 6 THEN '*' ELSE CAST(cust_no AS VARCHAR) END, 6, '0') || '-' ||
           lpad(CASE WHEN length(CAST(cust_sequence AS VARCHAR)) > 3 THEN '*' ELSE CAST(cust_sequence AS VARCHAR) END, 3, '0') AS account_no
    FROM ub_master WHERE lot_no IS NOT NULL AND connect_date IS NOT NULL AND coalesce(final_date, DATE '9999-12-31') >= connect_date
), meters AS (
    SELECT c.lot_no, c.ub_meter_con_id, c.ub_device_id, d.serial_no, c.install_date AS s, coalesce(c.remove_date, DATE '9999-12-31') AS e
    FROM ub_meter_con c JOIN ub_device d ON d.ub_device_id = c.ub_device_id
    WHERE c.ub_meter_con_id IS NOT NULL AND c.lot_no IS NOT NULL AND coalesce(c.remove_date, DATE '9999-12-31') >= c.install_date
      AND strpos(upper(coalesce(d.serial_no, '')), '-S') = 0
      AND strpos(upper(coalesce(d.serial_no, '')), 'HYDRANT') = 0
), spans AS (
    SELECT lot_no, s, e FROM accounts UNION ALL SELECT lot_no, s, e FROM meters
), days AS (
    SELECT lot_no, s AS day FROM spans
    UNION SELECT lot_no, e + 1 FROM spans WHERE e < DATE '9999-12-31'
), account_on AS (
    SELECT d.lot_no, d.day, arg_max(a, (a.s, a.ub_master_id)) AS a
    FROM days d JOIN accounts a ON a.lot_no = d.lot_no AND d.day BETWEEN a.s AND a.e GROUP BY d.lot_no, d.day
), meter_on AS (
    SELECT d.lot_no, d.day, arg_max(m, (m.ub_meter_con_id, m.ub_device_id)) AS m
    FROM days d JOIN meters m ON m.lot_no = d.lot_no AND d.day BETWEEN m.s AND m.e GROUP BY d.lot_no, d.day
), shown AS (
    SELECT lot_no, day, a.ub_master_id AS ub_master_id, a.account_no AS account_no, m.ub_meter_con_id AS ub_meter_con_id,
           m.ub_device_id AS ub_device_id, m.serial_no AS serial_no
    FROM days LEFT JOIN account_on USING (lot_no, day) LEFT JOIN meter_on USING (lot_no, day)
), starts AS (
    SELECT *, lead(day) OVER (PARTITION BY lot_no ORDER BY day) AS until
    FROM (SELECT *, row_number() OVER w = 1
                 OR lag(ub_master_id) OVER w IS DISTINCT FROM ub_master_id
                 OR lag(ub_meter_con_id) OVER w IS DISTINCT FROM ub_meter_con_id
                 OR lag(ub_device_id) OVER w IS DISTINCT FROM ub_device_id AS fresh
          FROM shown WINDOW w AS (PARTITION BY lot_no ORDER BY day))
    WHERE fresh
)
SELECT lot_no, day AS valid_from, until - 1 AS valid_to, ub_master_id, account_no, ub_meter_con_id, ub_device_id, serial_no
FROM starts WHERE ub_master_id IS NOT NULL OR ub_meter_con_id IS NOT NULL
