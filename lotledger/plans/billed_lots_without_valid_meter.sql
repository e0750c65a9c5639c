-- Rows of the one-row-per-lot billed summary (2026, period 2) whose lot has no valid active meter.
SELECT s.lot_no, s.service_address, s.latest_active_account
FROM {{billed_connection_summary_per_lot}} s
WHERE NOT EXISTS (SELECT 1 FROM {{latest_valid_meter}} v WHERE v.lot_no = s.lot_no)
