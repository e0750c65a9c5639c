-- Per period and cost center: billed accounts and consumption of distinct billed readings.
WITH centers AS (
    SELECT cust_no, cust_sequence, billing_cycle
    FROM ub_master
    QUALIFY row_number() OVER (PARTITION BY cust_no, cust_sequence ORDER BY connect_date DESC NULLS LAST, ub_master_id DESC) = 1
)
SELECT r.reading_year, r.reading_period,
       CASE WHEN c.billing_cycle BETWEEN 1 AND 4 THEN 'Marina' WHEN c.billing_cycle BETWEEN 5 AND 10 THEN 'Ord Community'
            ELSE 'Unknown' END AS cost_center,
       count(DISTINCT (r.cust_no, r.cust_sequence)) AS billed_accounts, sum(r.consumption) AS consumption
FROM (SELECT DISTINCT * FROM ub_meter_hist WHERE billed = 1 AND reading_period IS NOT NULL) r
LEFT JOIN centers c ON c.cust_no = r.cust_no AND c.cust_sequence = r.cust_sequence
GROUP BY ALL
