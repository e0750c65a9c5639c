-- The billed summary's account step: per lot with an account, its first
-- connection and its newest ACTIVE account (latest connect date, then highest id).
WITH accounts AS (
    SELECT lot_no, ub_master_id, connect_date, final_date, acct_status,
           CASE WHEN cust_no IS NULL OR cust_sequence IS NULL THEN NULL ELSE
            lpad(CASE WHEN length(CAST(cust_no AS VARCHAR)) > 6 THEN '*' ELSE CAST(cust_no AS VARCHAR) END, 6, '0') || '-' ||
            lpad(CASE WHEN length(CAST(cust_sequence AS VARCHAR)) > 3 THEN '*' ELSE CAST(cust_sequence AS VARCHAR) END, 3, '0') END AS account_no
    FROM ub_master
    WHERE lot_no IS NOT NULL
), newest_active AS (
    SELECT lot_no, account_no, connect_date, final_date,
           row_number() OVER (PARTITION BY lot_no ORDER BY connect_date DESC NULLS LAST, ub_master_id DESC) AS rn
    FROM accounts
    WHERE upper(rtrim(coalesce(acct_status, ''), ' ')) = 'ACTIVE'
), firsts AS (
    SELECT lot_no, min(connect_date) AS first_connection_date FROM accounts GROUP BY lot_no
)
SELECT f.lot_no, f.first_connection_date, a.account_no AS latest_active_account,
       a.connect_date AS latest_account_start_date, a.final_date AS latest_account_end_date
FROM firsts f LEFT JOIN newest_active a ON a.lot_no = f.lot_no AND a.rn = 1
