-- Accounts sharing a day with another account on the same lot, by direct pairing
-- (fine for checking; the library never pairs a lot's accounts).
WITH t AS (
    SELECT ub_master_id, lot_no, connect_date AS s, final_date AS e
    FROM ub_master
    WHERE lot_no IS NOT NULL AND connect_date IS NOT NULL AND (final_date IS NULL OR final_date >= connect_date)
), pairs AS (
    SELECT a.ub_master_id, a.lot_no,
           a.e IS NULL AND b.e IS NULL AS open_shared,
           least(coalesce(a.e, b.e), coalesce(b.e, a.e)) AS shared_end
    FROM t a JOIN t b ON a.lot_no = b.lot_no AND a.ub_master_id <> b.ub_master_id
    WHERE b.s <= coalesce(a.e, DATE '9999-12-31') AND a.s <= coalesce(b.e, DATE '9999-12-31')
)
SELECT ub_master_id, lot_no, count(*) AS overlaps,
       CASE WHEN bool_or(open_shared) THEN NULL ELSE max(shared_end) END AS latest_overlap_end
FROM pairs
GROUP BY ub_master_id, lot_no
