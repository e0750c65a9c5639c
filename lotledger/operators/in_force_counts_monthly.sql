-- Per month start from 2019-01 to 2026-06: lots with an account in force, by the
-- cost center of the lot's newest account in force on that date.
WITH months AS (
    SELECT CAST(unnest(generate_series(DATE '2019-01-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE) AS as_of
), shown AS (
    SELECT as_of, lot_no, billing_cycle FROM (
        SELECT m.as_of, a.lot_no, a.billing_cycle,
               row_number() OVER (PARTITION BY m.as_of, a.lot_no ORDER BY a.connect_date DESC, a.ub_master_id DESC) AS rn
        FROM months m
        JOIN ub_master a ON a.lot_no IS NOT NULL AND a.connect_date <= m.as_of
                        AND (a.final_date IS NULL OR a.final_date >= m.as_of)
    ) WHERE rn = 1
)
SELECT as_of,
       CASE WHEN billing_cycle BETWEEN 1 AND 4 THEN 'Marina'
            WHEN billing_cycle BETWEEN 5 AND 10 THEN 'Ord Community' ELSE 'Unknown' END AS cost_center,
       count(*) AS lots
FROM shown
GROUP BY ALL
