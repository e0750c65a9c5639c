-- Lots whose presence in the as-of inventory, or whose shown account, differs
-- between 2026-01-01 and 2026-04-01.
WITH addresses AS (
    SELECT lot_no,
           trim(left(coalesce(street_number, ''), 20) || ' ' || coalesce(street_directional, '') || ' ' || coalesce(street_name, '')
            || CASE WHEN addr_2 IS NOT NULL AND regexp_matches(addr_2, '[^ ]') THEN ' ' || addr_2 ELSE '' END, ' ') AS service_address
    FROM lot
), kept AS (
    SELECT lot_no FROM addresses
    WHERE strpos(upper(service_address), 'SEWER') = 0 AND strpos(upper(service_address), 'HYDRANT') = 0
), accounts AS (
    SELECT lot_no, ub_master_id, connect_date, final_date,
           CASE WHEN cust_no IS NULL OR cust_sequence IS NULL THEN NULL ELSE
            lpad(CASE WHEN length(CAST(cust_no AS VARCHAR)) > 6 THEN '*' ELSE CAST(cust_no AS VARCHAR) END, 6, '0') || '-' ||
            lpad(CASE WHEN length(CAST(cust_sequence AS VARCHAR)) > 3 THEN '*' ELSE CAST(cust_sequence AS VARCHAR) END, 3, '0') END AS account_no
    FROM ub_master
    WHERE lot_no IS NOT NULL
), shown AS (
    SELECT d, lot_no, account_no FROM (
        SELECT v.d, a.lot_no, a.account_no,
               row_number() OVER (PARTITION BY v.d, a.lot_no ORDER BY a.connect_date DESC, a.ub_master_id DESC) AS rn
        FROM (VALUES (DATE '2026-01-01'), (DATE '2026-04-01')) v(d)
        JOIN accounts a ON a.connect_date <= v.d AND (a.final_date IS NULL OR a.final_date >= v.d)
        JOIN kept k ON k.lot_no = a.lot_no
    ) WHERE rn = 1
), d1 AS (
    SELECT lot_no, account_no FROM shown WHERE d = DATE '2026-01-01'
), d2 AS (
    SELECT lot_no, account_no FROM shown WHERE d = DATE '2026-04-01'
)
SELECT coalesce(d1.lot_no, d2.lot_no) AS lot_no,
       CASE WHEN d1.lot_no IS NULL THEN 'ADDED' WHEN d2.lot_no IS NULL THEN 'DROPPED' ELSE 'ACCOUNT_CHANGED' END AS change,
       d1.account_no AS account_d1, d2.account_no AS account_d2
FROM d1 FULL JOIN d2 ON d1.lot_no = d2.lot_no
WHERE d1.lot_no IS NULL OR d2.lot_no IS NULL OR d1.account_no IS DISTINCT FROM d2.account_no
