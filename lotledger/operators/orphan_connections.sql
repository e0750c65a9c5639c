-- Connections naming a lot or a device that does not exist.
SELECT ub_meter_con_id, lot_no, ub_device_id, unknown_lot, unknown_device FROM (
    SELECT c.ub_meter_con_id, c.lot_no, c.ub_device_id,
           (c.lot_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lot l WHERE l.lot_no = c.lot_no)) AS unknown_lot,
           (NOT EXISTS (SELECT 1 FROM ub_device d WHERE d.ub_device_id = c.ub_device_id)) AS unknown_device
    FROM ub_meter_con c
)
WHERE unknown_lot OR unknown_device
