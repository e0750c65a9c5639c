-- Distinct (billed account, lot) pairs for reading year 2026, period 2.
SELECT DISTINCT b.cust_no, b.cust_sequence, m.lot_no,
       CASE WHEN b.cust_no IS NULL OR b.cust_sequence IS NULL THEN NULL ELSE
        lpad(CASE WHEN length(CAST(b.cust_no AS VARCHAR)) > 6 THEN '*' ELSE CAST(b.cust_no AS VARCHAR) END, 6, '0') || '-' ||
        lpad(CASE WHEN length(CAST(b.cust_sequence AS VARCHAR)) > 3 THEN '*' ELSE CAST(b.cust_sequence AS VARCHAR) END, 3, '0') END AS billed_account_no
FROM (SELECT DISTINCT cust_no, cust_sequence FROM ub_meter_hist
    WHERE reading_year = 2026 AND reading_period = 2 AND billed = 1) b
JOIN ub_master m ON m.cust_no = b.cust_no AND m.cust_sequence = b.cust_sequence
WHERE m.lot_no IS NOT NULL
