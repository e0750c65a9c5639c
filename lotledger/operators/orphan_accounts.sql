-- Accounts naming a lot that does not exist.
SELECT ub_master_id, lot_no, CASE WHEN cust_no IS NULL OR cust_sequence IS NULL THEN NULL ELSE
        lpad(CASE WHEN length(CAST(cust_no AS VARCHAR)) > 6 THEN '*' ELSE CAST(cust_no AS VARCHAR) END, 6, '0') || '-' ||
        lpad(CASE WHEN length(CAST(cust_sequence AS VARCHAR)) > 3 THEN '*' ELSE CAST(cust_sequence AS VARCHAR) END, 3, '0') END AS account_no, acct_status
FROM ub_master m
WHERE lot_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lot l WHERE l.lot_no = m.lot_no)
