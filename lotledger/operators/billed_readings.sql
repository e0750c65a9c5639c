-- Billed readings of reading year 2026, period 2; repeats stay.
SELECT cust_no, cust_sequence, reading_year, reading_period, billed, read_date, consumption, posted_at
FROM ub_meter_hist
WHERE reading_year = 2026 AND reading_period = 2 AND billed = 1
