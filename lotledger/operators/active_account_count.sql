-- Per lot: the number of its ACTIVE accounts.
SELECT lot_no, count(*) AS active_account_count
FROM ub_master
WHERE lot_no IS NOT NULL AND upper(rtrim(coalesce(acct_status, ''), ' ')) = 'ACTIVE'
GROUP BY lot_no
