-- Meters in service on 2026-04-01 (best meter of tier 1, installed by then) by
-- meter type and whole years completed since installation.
WITH in_service AS (
    SELECT b.install_date, t.meter_type
    FROM {{best_meter}} b
    LEFT JOIN ub_device d ON d.ub_device_id = b.ub_device_id
    LEFT JOIN ub_device_type t ON t.ub_device_type_id = d.ub_device_type_id
    WHERE b.meter_tier = 1 AND b.install_date <= DATE '2026-04-01'
)
SELECT meter_type,
       CAST(2026 - year(install_date) - CASE WHEN strftime(install_date, '%m%d') > '0401' THEN 1 ELSE 0 END AS INTEGER) AS age_years,
       count(*) AS meters
FROM in_service
GROUP BY ALL
