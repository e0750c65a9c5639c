-- Distinct readings with at least one problem, how often each occurs, and its problems in alphabetical order.
WITH readings AS (
    SELECT *, count(*) AS copies FROM ub_meter_hist GROUP BY ALL
), records AS (
    SELECT r.*,
           (SELECT count(*) FROM ub_master m WHERE m.cust_no = r.cust_no AND m.cust_sequence = r.cust_sequence) AS accounts,
           (SELECT count(*) FROM ub_master m JOIN lot l ON l.lot_no = m.lot_no
            WHERE m.cust_no = r.cust_no AND m.cust_sequence = r.cust_sequence) AS lots,
           (SELECT count(*) FROM ub_master m WHERE m.cust_no = r.cust_no AND m.cust_sequence = r.cust_sequence
            AND coalesce(r.read_date >= m.connect_date, true) AND coalesce(r.read_date <= m.final_date, true)) AS covering
    FROM readings r
)
SELECT cust_no, cust_sequence, reading_year, reading_period, billed, read_date, consumption, posted_at, copies, problems
FROM (SELECT *, list_filter([
          CASE WHEN consumption < 0 THEN 'NEGATIVE_USE' END,
          CASE WHEN accounts = 0 THEN 'NO_ACCOUNT' END,
          CASE WHEN read_date IS NULL THEN 'NO_DATE' END,
          CASE WHEN accounts > 0 AND lots = 0 THEN 'NO_LOT' END,
          CASE WHEN reading_period IS NULL THEN 'NO_PERIOD' END,
          CASE WHEN consumption IS NULL THEN 'NO_USE' END,
          CASE WHEN accounts > 0 AND covering = 0 THEN 'OUTSIDE_TENANCY' END], lambda p: p IS NOT NULL) AS problems
      FROM records)
WHERE len(problems) > 0
