-- Per lot: the reports listing it, the reasons of the others, and how many accounts and serials they show.
WITH shown AS (
    SELECT lot_no, 'billed' AS report, latest_active_account AS account, meter_serial_number AS serial FROM {{billed_connection_summary_per_lot}}
    UNION ALL SELECT lot_no, 'inventory', latest_account, meter_serial_number FROM {{meter_inventory}}
    UNION ALL SELECT lot_no, 'as_of', latest_account, meter_serial_number FROM {{meter_inventory_as_of}}
), lots AS (
    SELECT a.lot_no, regexp_matches(upper(a.service_address), 'SEWER|HYDRANT') AS excluded,
           a.lot_no IN (SELECT lot_no FROM ub_master WHERE lot_no IS NOT NULL) AS has_account,
           coalesce(bool_or(s.report = 'billed'), false) AS in_billed,
           coalesce(bool_or(s.report = 'inventory'), false) AS in_inventory,
           coalesce(bool_or(s.report = 'as_of'), false) AS in_as_of,
           count(DISTINCT 'is ' || s.account) + coalesce(bool_or(s.report IS NOT NULL AND s.account IS NULL), false)::INT AS accounts_shown,
           count(DISTINCT 'is ' || s.serial) + coalesce(bool_or(s.report IS NOT NULL AND s.serial IS NULL), false)::INT AS serials_shown
    FROM {{lot_addresses}} a LEFT JOIN shown s ON s.lot_no = a.lot_no
    GROUP BY a.lot_no, a.service_address
)
SELECT lot_no, in_billed, in_inventory, in_as_of,
       CASE WHEN in_billed THEN NULL WHEN has_account THEN 'NOT_BILLED' ELSE 'NO_ACCOUNT' END AS billed_reason,
       CASE WHEN in_inventory THEN NULL WHEN excluded THEN 'EXCLUDED_SITE' ELSE 'NO_METER' END AS inventory_reason,
       CASE WHEN in_as_of THEN NULL WHEN excluded THEN 'EXCLUDED_SITE' ELSE 'NOT_IN_FORCE' END AS as_of_reason,
       accounts_shown, serials_shown
FROM lots
