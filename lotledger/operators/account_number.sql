-- Per account: xxxxxx-xxx from customer number and sequence, '*' for an overlong part.
SELECT ub_master_id,
       CASE WHEN cust_no IS NULL OR cust_sequence IS NULL THEN NULL ELSE
        lpad(CASE WHEN length(CAST(cust_no AS VARCHAR)) > 6 THEN '*' ELSE CAST(cust_no AS VARCHAR) END, 6, '0') || '-' ||
        lpad(CASE WHEN length(CAST(cust_sequence AS VARCHAR)) > 3 THEN '*' ELSE CAST(cust_sequence AS VARCHAR) END, 3, '0') END AS account_no
FROM ub_master
