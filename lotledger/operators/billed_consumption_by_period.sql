-- Per reading year and period: billed rows, billed accounts, billed consumption and its mean per account.
WITH per_account AS (
    SELECT reading_year, reading_period, cust_no, cust_sequence,
           count(*) AS billed_rows, sum(consumption) AS total_consumption
    FROM ub_meter_hist
    WHERE billed = 1 AND reading_year IS NOT NULL AND reading_period IS NOT NULL
    GROUP BY reading_year, reading_period, cust_no, cust_sequence
)
SELECT reading_year, reading_period,
       CAST(sum(billed_rows) AS BIGINT) AS billed_rows,
       count(*) AS billed_accounts,
       sum(total_consumption) AS total_consumption,
       avg(total_consumption) AS mean_account_consumption
FROM per_account
GROUP BY reading_year, reading_period
