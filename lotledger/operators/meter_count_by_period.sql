-- Per reading year and period: billed rows, distinct billed accounts, distinct lots of those accounts.
WITH billed AS (
    SELECT reading_year, reading_period, cust_no, cust_sequence
    FROM ub_meter_hist
    WHERE billed = 1 AND reading_year IS NOT NULL AND reading_period IS NOT NULL
), lots AS (
    SELECT DISTINCT b.reading_year, b.reading_period, m.lot_no
    FROM (SELECT DISTINCT * FROM billed) b
    JOIN ub_master m ON m.cust_no = b.cust_no AND m.cust_sequence = b.cust_sequence
    WHERE m.lot_no IS NOT NULL
)
SELECT p.reading_year, p.reading_period, p.billed_rows, p.billed_accounts,
       coalesce(l.billed_lots, 0) AS billed_lots
FROM (SELECT reading_year, reading_period, count(*) AS billed_rows,
             count(DISTINCT (cust_no, cust_sequence)) AS billed_accounts
      FROM billed GROUP BY reading_year, reading_period) p
LEFT JOIN (SELECT reading_year, reading_period, count(*) AS billed_lots
           FROM lots GROUP BY reading_year, reading_period) l
  ON l.reading_year = p.reading_year AND l.reading_period = p.reading_period
