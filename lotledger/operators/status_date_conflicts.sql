-- Accounts whose status word and dates disagree on 2026-04-01.
SELECT ub_master_id, lot_no, acct_status, conflict FROM (
    SELECT ub_master_id, lot_no, acct_status,
           CASE WHEN upper(rtrim(coalesce(acct_status, ''), ' ')) = 'ACTIVE' AND final_date < DATE '2026-04-01' THEN 'ACTIVE_ENDED'
                WHEN NOT (upper(rtrim(coalesce(acct_status, ''), ' ')) = 'ACTIVE') AND final_date IS NULL AND connect_date <= DATE '2026-04-01' THEN 'OPEN_NOT_ACTIVE'
           END AS conflict
    FROM ub_master
    WHERE lot_no IS NOT NULL
)
WHERE conflict IS NOT NULL
