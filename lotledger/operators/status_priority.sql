-- Per account: 0 when ACTIVE, else 1.
SELECT ub_master_id, CASE WHEN upper(rtrim(coalesce(acct_status, ''), ' ')) = 'ACTIVE' THEN 0 ELSE 1 END AS status_priority
FROM ub_master
