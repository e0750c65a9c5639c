-- Readings posted more than 30 days after they were read (UTC posting date), repeats kept.
SELECT * FROM (
    SELECT cust_no, cust_sequence, reading_year, reading_period, billed, read_date, consumption, posted_at,
           CAST(datediff('day', read_date, CAST(posted_at AS DATE)) AS INTEGER) AS lag_days
    FROM ub_meter_hist
    WHERE read_date IS NOT NULL
)
WHERE lag_days > 30
