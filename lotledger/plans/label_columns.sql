-- The labelled inventory: the meter inventory's rows under other headings.
SELECT * FROM {{meter_inventory}}
