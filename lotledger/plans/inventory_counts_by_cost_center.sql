-- Inventoried lots per cost center and category as stored.
SELECT cost_center, st_category, count(*) AS lots
FROM {{meter_inventory}}
GROUP BY cost_center, st_category
