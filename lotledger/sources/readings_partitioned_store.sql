-- The partitioned reading table holds exactly the reading history, repeats included.
SELECT cust_no, cust_sequence, reading_year, reading_period, billed, read_date, consumption, posted_at
FROM ub_meter_hist
