-- Per calendar year: connections installed and connections removed.
WITH events AS (
    SELECT CAST(year(install_date) AS INTEGER) AS year, 1 AS installs, 0 AS removals FROM ub_meter_con WHERE install_date IS NOT NULL
    UNION ALL
    SELECT CAST(year(remove_date) AS INTEGER), 0, 1 FROM ub_meter_con WHERE remove_date IS NOT NULL
)
SELECT year, CAST(sum(installs) AS BIGINT) AS installs, CAST(sum(removals) AS BIGINT) AS removals
FROM events
GROUP BY year
