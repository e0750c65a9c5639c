-- Per lot: its ACTIVE account numbers, sorted as text and joined by ', '.
SELECT lot_no, string_agg(account_no, ', ' ORDER BY account_no) AS active_accounts
FROM (SELECT lot_no, CASE WHEN cust_no IS NULL OR cust_sequence IS NULL THEN NULL ELSE
        lpad(CASE WHEN length(CAST(cust_no AS VARCHAR)) > 6 THEN '*' ELSE CAST(cust_no AS VARCHAR) END, 6, '0') || '-' ||
        lpad(CASE WHEN length(CAST(cust_sequence AS VARCHAR)) > 3 THEN '*' ELSE CAST(cust_sequence AS VARCHAR) END, 3, '0') END AS account_no
      FROM ub_master
      WHERE lot_no IS NOT NULL AND upper(rtrim(coalesce(acct_status, ''), ' ')) = 'ACTIVE')
GROUP BY lot_no
