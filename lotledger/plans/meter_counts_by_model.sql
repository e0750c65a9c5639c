-- Inventoried lots per meter manufacturer, model, size and type; unknown models form their own group.
SELECT meter_manufacturer, meter_model, meter_size, meter_type, count(*) AS lots
FROM {{meter_inventory}}
GROUP BY meter_manufacturer, meter_model, meter_size, meter_type
