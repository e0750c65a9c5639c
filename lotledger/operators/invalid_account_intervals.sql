-- Accounts that end before they start.
SELECT ub_master_id, lot_no, connect_date, final_date,
       CAST(connect_date - final_date AS INTEGER) AS days_negative
FROM ub_master
WHERE connect_date IS NOT NULL AND final_date IS NOT NULL AND final_date < connect_date
