-- Per account on a lot: its place among the lot's tenancies by connect date, then id.
SELECT ub_master_id, lot_no, CAST(tenancy_no AS INTEGER) AS tenancy_no, tenancies, tenancy_no = tenancies AS is_latest
FROM (SELECT ub_master_id, lot_no,
             row_number() OVER (PARTITION BY lot_no ORDER BY connect_date ASC NULLS LAST, ub_master_id ASC) AS tenancy_no,
             count(*) OVER (PARTITION BY lot_no) AS tenancies
      FROM ub_master
      WHERE lot_no IS NOT NULL)
