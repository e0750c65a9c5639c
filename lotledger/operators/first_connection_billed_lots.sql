-- First connection date of the lots billed in reading year 2026, period 2.
SELECT l.lot_no, min(a.connect_date) AS first_connection_date
FROM (SELECT DISTINCT m.lot_no
      FROM (SELECT DISTINCT cust_no, cust_sequence FROM ub_meter_hist
    WHERE reading_year = 2026 AND reading_period = 2 AND billed = 1) b
      JOIN ub_master m ON m.cust_no = b.cust_no AND m.cust_sequence = b.cust_sequence
      WHERE m.lot_no IS NOT NULL) l
JOIN ub_master a ON a.lot_no = l.lot_no
GROUP BY l.lot_no
