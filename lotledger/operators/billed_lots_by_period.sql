-- Per reading year, period and lot reached by a billed account: distinct billed accounts.
WITH billed AS (
    SELECT DISTINCT reading_year, reading_period, cust_no, cust_sequence
    FROM ub_meter_hist
    WHERE billed = 1 AND reading_year IS NOT NULL AND reading_period IS NOT NULL
), lots AS (
    SELECT DISTINCT cust_no, cust_sequence, lot_no FROM ub_master WHERE lot_no IS NOT NULL
)
SELECT b.reading_year, b.reading_period, l.lot_no, count(*) AS billed_accounts
FROM billed b JOIN lots l ON l.cust_no = b.cust_no AND l.cust_sequence = b.cust_sequence
GROUP BY b.reading_year, b.reading_period, l.lot_no
