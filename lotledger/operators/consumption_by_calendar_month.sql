-- Per calendar month and cost center: each account's use, day by day since the reading before.
WITH centers AS (
    SELECT cust_no, cust_sequence, billing_cycle
    FROM ub_master
    QUALIFY row_number() OVER (PARTITION BY cust_no, cust_sequence ORDER BY connect_date DESC NULLS LAST, ub_master_id DESC) = 1
), per_day AS (
    SELECT cust_no, cust_sequence, read_date, sum(consumption) AS consumption
    FROM (SELECT DISTINCT * FROM ub_meter_hist WHERE read_date IS NOT NULL AND consumption IS NOT NULL)
    GROUP BY ALL
), spans AS (
    SELECT *, coalesce(lag(read_date) OVER (PARTITION BY cust_no, cust_sequence ORDER BY read_date) + 1, read_date) AS first
    FROM per_day
), days AS (
    SELECT cust_no, cust_sequence, consumption / (read_date - first + 1) AS share,
           unnest(generate_series(first, read_date, INTERVAL 1 DAY)) AS day
    FROM spans
)
SELECT CAST(date_trunc('month', d.day) AS DATE) AS month,
       CASE WHEN c.billing_cycle BETWEEN 1 AND 4 THEN 'Marina' WHEN c.billing_cycle BETWEEN 5 AND 10 THEN 'Ord Community'
            ELSE 'Unknown' END AS cost_center,
       sum(d.share) AS consumption
FROM days d LEFT JOIN centers c ON c.cust_no = d.cust_no AND c.cust_sequence = d.cust_sequence
GROUP BY ALL
