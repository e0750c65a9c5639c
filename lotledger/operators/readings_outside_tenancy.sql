-- Account keys read on days outside every one of their service intervals.
SELECT h.cust_no, h.cust_sequence, count(*) AS outside_rows,
       min(h.read_date) AS first_outside, max(h.read_date) AS last_outside
FROM ub_meter_hist h
WHERE h.read_date IS NOT NULL
  AND EXISTS (SELECT 1 FROM ub_master m WHERE m.cust_no = h.cust_no AND m.cust_sequence = h.cust_sequence)
  AND NOT EXISTS (
      SELECT 1 FROM ub_master m
      WHERE m.cust_no = h.cust_no AND m.cust_sequence = h.cust_sequence
        AND (m.connect_date IS NULL OR m.connect_date <= h.read_date)
        AND (m.final_date IS NULL OR m.final_date >= h.read_date))
GROUP BY h.cust_no, h.cust_sequence
