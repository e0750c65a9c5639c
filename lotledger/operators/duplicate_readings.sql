-- Reading rows occurring two or more times (nulls equal), with their number of copies.
SELECT cust_no, cust_sequence, reading_year, reading_period, billed, read_date, consumption, posted_at, count(*) AS copies
FROM ub_meter_hist
GROUP BY ALL
HAVING count(*) >= 2
