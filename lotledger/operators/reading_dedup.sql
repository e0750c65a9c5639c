-- The reading history with exact repeats removed (nulls equal).
SELECT DISTINCT cust_no, cust_sequence, reading_year, reading_period, billed, read_date, consumption, posted_at
FROM ub_meter_hist
