-- Rows of the as-of inventory (2026-04-01) whose lot has no eligible meter.
SELECT i.lot_no, i.service_address, i.latest_account, i.cost_center
FROM {{meter_inventory_as_of}} i
WHERE NOT EXISTS (SELECT 1 FROM {{best_meter}} b WHERE b.lot_no = i.lot_no)
