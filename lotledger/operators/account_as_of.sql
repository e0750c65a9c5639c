-- Per lot: the newest account in force on 2026-04-01.
SELECT lot_no, ub_master_id, account_no, acct_status, connect_date, final_date, billing_cycle
FROM (SELECT lot_no, ub_master_id, CASE WHEN cust_no IS NULL OR cust_sequence IS NULL THEN NULL ELSE
        lpad(CASE WHEN length(CAST(cust_no AS VARCHAR)) > 6 THEN '*' ELSE CAST(cust_no AS VARCHAR) END, 6, '0') || '-' ||
        lpad(CASE WHEN length(CAST(cust_sequence AS VARCHAR)) > 3 THEN '*' ELSE CAST(cust_sequence AS VARCHAR) END, 3, '0') END AS account_no, acct_status, connect_date, final_date, billing_cycle,
             row_number() OVER (PARTITION BY lot_no ORDER BY connect_date DESC, ub_master_id DESC) AS rn
      FROM ub_master
      WHERE lot_no IS NOT NULL AND connect_date <= DATE '2026-04-01'
        AND (final_date IS NULL OR final_date >= DATE '2026-04-01'))
WHERE rn = 1
