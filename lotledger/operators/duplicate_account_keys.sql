-- Customer number and sequence pairs held by two or more accounts.
SELECT cust_no, cust_sequence, count(*) AS accounts, count(DISTINCT lot_no) AS lots,
       min(ub_master_id) AS min_ub_master_id, max(ub_master_id) AS max_ub_master_id
FROM ub_master
GROUP BY cust_no, cust_sequence
HAVING count(*) >= 2
