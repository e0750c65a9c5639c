-- Every master row, with a lot, of an account billed in reading year 2026, period 2.
SELECT m.ub_master_id, m.cust_no, m.cust_sequence, m.lot_no
FROM (SELECT DISTINCT cust_no, cust_sequence FROM ub_meter_hist
    WHERE reading_year = 2026 AND reading_period = 2 AND billed = 1) b
JOIN ub_master m ON m.cust_no = b.cust_no AND m.cust_sequence = b.cust_sequence
WHERE m.lot_no IS NOT NULL
