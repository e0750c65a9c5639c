-- Account keys that have readings but no account record.
SELECT cust_no, cust_sequence, count(*) AS reading_rows,
       count(*) FILTER (WHERE billed = 1) AS billed_rows,
       min(read_date) AS first_read_date, max(read_date) AS last_read_date
FROM ub_meter_hist h
WHERE NOT EXISTS (SELECT 1 FROM ub_master m WHERE m.cust_no = h.cust_no AND m.cust_sequence = h.cust_sequence)
GROUP BY cust_no, cust_sequence
