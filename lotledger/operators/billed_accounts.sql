-- Distinct accounts billed in reading year 2026, period 2.
SELECT cust_no, cust_sequence, CASE WHEN cust_no IS NULL OR cust_sequence IS NULL THEN NULL ELSE
        lpad(CASE WHEN length(CAST(cust_no AS VARCHAR)) > 6 THEN '*' ELSE CAST(cust_no AS VARCHAR) END, 6, '0') || '-' ||
        lpad(CASE WHEN length(CAST(cust_sequence AS VARCHAR)) > 3 THEN '*' ELSE CAST(cust_sequence AS VARCHAR) END, 3, '0') END AS billed_account_no
FROM (SELECT DISTINCT cust_no, cust_sequence FROM ub_meter_hist
    WHERE reading_year = 2026 AND reading_period = 2 AND billed = 1)
