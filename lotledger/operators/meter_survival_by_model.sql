-- Per model and age with removals: lives that reached the age, those removed at it, and the share surviving it.
WITH lives AS (
    SELECT t.ub_device_type_id, t.model_no,
           coalesce(c.remove_date <= DATE '2026-04-01', false) AS ended,
           least(coalesce(c.remove_date, DATE '2026-04-01'), DATE '2026-04-01') - c.install_date AS age
    FROM (SELECT DISTINCT * FROM ub_meter_con) c
    JOIN ub_device d ON d.ub_device_id = c.ub_device_id
    LEFT JOIN ub_device_type t ON t.ub_device_type_id = d.ub_device_type_id
    WHERE c.ub_meter_con_id IS NOT NULL AND c.lot_no IS NOT NULL
      AND strpos(upper(coalesce(d.serial_no, '')), '-S') = 0
      AND strpos(upper(coalesce(d.serial_no, '')), 'HYDRANT') = 0
      AND c.install_date <= DATE '2026-04-01' AND (c.remove_date IS NULL OR c.remove_date >= c.install_date)
), ages AS (
    SELECT ub_device_type_id, model_no, age, count(*) AS removed
    FROM lives WHERE ended GROUP BY ALL
), risks AS (
    SELECT a.*, (SELECT count(*) FROM lives l
                 WHERE l.ub_device_type_id IS NOT DISTINCT FROM a.ub_device_type_id AND l.age >= a.age) AS at_risk
    FROM ages a
)
SELECT ub_device_type_id, model_no, age AS age_days, at_risk, removed,
       product(1 - removed / at_risk) OVER (PARTITION BY ub_device_type_id ORDER BY age) AS survival
FROM risks
