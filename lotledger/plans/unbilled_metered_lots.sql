-- Lots of the as-of inventory (2026-04-01) with an eligible meter and no
-- account billed in reading year 2026, period 2.
SELECT i.lot_no, i.service_address, i.latest_account, i.cost_center, i.meter_serial_number
FROM {{meter_inventory_as_of}} i
WHERE EXISTS (SELECT 1 FROM {{best_meter}} b WHERE b.lot_no = i.lot_no)
  AND NOT EXISTS (SELECT 1 FROM {{billed_lots}} x WHERE x.lot_no = i.lot_no)
