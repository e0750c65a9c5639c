-- Per lot: the earliest connect date of any of its accounts.
SELECT lot_no, min(connect_date) AS first_connection_date
FROM ub_master
WHERE lot_no IS NOT NULL
GROUP BY lot_no
