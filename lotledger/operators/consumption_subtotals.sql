-- Billed consumption per period and cost center, and each kind of subtotal summed separately.
WITH totals AS (SELECT * FROM {{consumption_by_cost_center}})
SELECT 'period and cost center' AS level, reading_year, reading_period, cost_center, consumption FROM totals
UNION ALL SELECT 'period', reading_year, reading_period, NULL, sum(consumption) FROM totals GROUP BY reading_year, reading_period
UNION ALL SELECT 'year and cost center', reading_year, NULL, cost_center, sum(consumption) FROM totals GROUP BY reading_year, cost_center
UNION ALL SELECT 'year', reading_year, NULL, NULL, sum(consumption) FROM totals GROUP BY reading_year
UNION ALL SELECT 'cost center', NULL, NULL, cost_center, sum(consumption) FROM totals GROUP BY cost_center
UNION ALL SELECT 'total', NULL, NULL, NULL, sum(consumption) FROM totals HAVING count(*) > 0
