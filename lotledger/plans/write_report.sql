-- The delivered report read back: exactly the meter inventory.
SELECT * FROM {{meter_inventory}}
