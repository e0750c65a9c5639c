-- Per account: the cost center its billing cycle falls in.
SELECT ub_master_id, billing_cycle,
       CASE WHEN billing_cycle BETWEEN 1 AND 4 THEN 'Marina'
            WHEN billing_cycle BETWEEN 5 AND 10 THEN 'Ord Community'
            ELSE 'Unknown' END AS cost_center
FROM ub_master
